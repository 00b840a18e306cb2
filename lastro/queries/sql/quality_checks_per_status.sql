SELECT status, count(*) AS quantidade_checks FROM quality_offenders WHERE offenders > 0 GROUP BY ALL
UNION ALL
SELECT 'PASS', 33 - count(*) FROM quality_offenders WHERE offenders > 0
