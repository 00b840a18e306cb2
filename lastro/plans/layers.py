"""Medallion layers as lazy DataFrames over the raw feeds.

The batch jobs persist each layer in sequence. ``Layers`` instead chains the same transformations
in a single query plan, for ad hoc queries that shouldn't wait for a load. Each entity is shuffled
once across validation, Bronze and Silver, and only the feeds that a result depends on are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CDC_ENTITIES,
    CLIENTS,
    ENTITIES,
    OPERATION,
    REFUNDS,
    RISK_EVENTS,
    TRANSACTIONS,
    Entity,
)
from lastro.operators.lookups import candidates, lookup
from lastro.operators.references import orphans
from lastro.operators.rules import passes_all_rules
from lastro.operators.skew import KeyedRows, split_hot_keys, estimate_hot_key_shares
from lastro.plans import products, silver, star
from lastro.plans.bronze import to_bronze
from lastro.plans.landing import LandingRows
from lastro.plans.validation import build_field_rules, filter_well_formed, deduplicate
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.feeds import Feeds

_IS_LIVE = f"{OPERATION} <> 'D'"


class Layers:
    """Bronze, Silver and Gold views over the rows returned by ``landing``."""

    def __init__(self, landing: LandingRows):
        self.landing = cache(landing)
        self._hot_keys = cache(self._find_hot_keys)

    @classmethod
    def of(cls, spark: SparkSession, folder: str, as_of: date | None = None) -> Layers:
        """Build the layers from the feed tables in ``folder``, optionally as of a past date."""
        return cls(Feeds(spark, folder, as_of).landing)

    def bronze(self, entity: Entity) -> DataFrame:
        """Return the valid rows with typed columns and a record hash."""
        return self.deliveries(entity).rows()

    def deliveries(
        self,
        entity: Entity,
        prepare: silver.Preparation = silver.unchanged,
        named_by: DataFrame | None = None,
    ) -> KeyedRows:
        """Return Bronze partitioned by key. Field validation and ``prepare`` precede the shuffle.

        Keys are processed independently, so when a result only needs the keys referenced by
        ``named_by``, the other keys are pruned as well.
        """
        valid_df = filter_well_formed(self.landing(entity), entity)
        if named_by is not None:
            valid_df = candidates(valid_df, named_by, entity.key)
        keyed_rows = split_hot_keys(
            prepare(valid_df), entity.key, hot=self._hot_keys(entity)
        )
        return deduplicate(keyed_rows, entity).transform(to_bronze, entity)

    def history(self, entity: Entity) -> DataFrame:
        """Return the Silver history of a CDC entity."""
        return silver.history(self.deliveries(entity), entity)

    def latest(self, entity: Entity, named_by: DataFrame | None = None) -> DataFrame:
        """Return the latest record for each key, before foreign key checks."""
        return silver.latest(self.deliveries(entity, named_by=named_by), entity)

    def live(self, entity: Entity) -> DataFrame:
        """Return a CDC entity's current, non-deleted records without building its history."""
        return self.latest(entity).filter(_IS_LIVE)

    def known_keys(
        self, entity: Entity, named_by: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct valid parent keys. Keys absent from ``named_by`` may be pruned."""
        if entity.is_change_log:
            return (
                filter_well_formed(self.landing(entity), entity)
                .select(entity.key)
                .distinct()
            )
        checked_df = self._checked(entity, {}, named_by)
        return silver.trusted(checked_df, entity).select(entity.key)

    def trusted(self, entity: Entity) -> DataFrame:
        """Return the Silver rows of an event entity."""
        return silver.trusted(
            self._checked(entity, {}, winners=silver.sifted_winners), entity
        )

    def orphans(self, entity: Entity) -> DataFrame:
        """Return an event entity's latest records that reference a missing parent."""
        return orphans(self._checked(entity, {}))

    def client_dimension(self) -> DataFrame:
        """Return one row per non-deleted client."""
        return star.client_dimension(self.live(CLIENTS))

    def account_dimension(self) -> DataFrame:
        """Return one row per non-deleted account."""
        return star.account_dimension(self.live(ACCOUNTS), self.client_dimension())

    def card_dimension(self) -> DataFrame:
        """Return one row per non-deleted card."""
        return star.card_dimension(self.live(CARDS), self.account_dimension())

    def transactions(
        self,
        risk: bool = False,
        refunds: bool = False,
        owner: bool = False,
        named_by: DataFrame | None = None,
    ) -> DataFrame:
        """Return Silver transactions, optionally enriched with risk, refunds and ``cliente_id``."""
        required = {
            TRANSACTIONS: True,
            RISK_EVENTS: risk,
            REFUNDS: refunds,
            ACCOUNTS: owner,
        }
        self._sample(entity for entity in required if required[entity])
        parents = (
            {ACCOUNTS: _get_account_owners(self.latest(ACCOUNTS))} if owner else {}
        )
        return self._transactions(parents, risk, refunds, named_by)

    def fact(self) -> DataFrame:
        """Build the transaction fact. Foreign key checks and dimension lookups share joins."""
        self._sample(ENTITIES)
        clients = self.live(CLIENTS).selectExpr(
            "cliente_id", f"true AS {star.CLIENT_IS_LIVE}"
        )
        parents = {
            ACCOUNTS: lookup(
                _get_account_owners(self.latest(ACCOUNTS)), clients, "cliente_id"
            ),
            CARDS: self.latest(CARDS).selectExpr(
                "cartao_id", f"{_IS_LIVE} AS {star.CARD_IS_LIVE}"
            ),
        }
        return star.build_transaction_fact(
            self._transactions(parents, risk=True, refunds=True)
        )

    def client_months(self) -> DataFrame:
        """Build the monthly client activity data product."""
        fact = star.with_calendar(
            self.transactions(risk=True, refunds=True, owner=True)
        )
        return products.with_client_key(
            products.client_months(fact), self.client_dimension()
        )

    def risk_indicators(self) -> DataFrame:
        """Build the risk indicators for each client with transactions."""
        fact = self.transactions(risk=True, refunds=True, owner=True)
        return products.with_client_key(
            products.risk_indicators(fact), self.client_dimension()
        )

    def features(self) -> DataFrame:
        """Build the full feature set for each non-deleted client."""
        return self._features(tuple(products.ACTIVITY_FEATURES), children=True)

    def spending_features(self) -> DataFrame:
        """Build account, card and spending features without reading risk events or refunds."""
        return self._features(products.SPENDING_FEATURES, children=False)

    def _features(
        self, activity_features: tuple[str, ...], children: bool
    ) -> DataFrame:
        self._sample(ENTITIES if children else (*CDC_ENTITIES, TRANSACTIONS))
        account_columns = (
            "conta_id",
            "cliente_id",
            "saldo",
            "limite_credito",
            OPERATION,
        )
        accounts = materialize(self.latest(ACCOUNTS).select(*account_columns))
        return products.build_client_features(
            self.client_dimension(),
            accounts.filter(_IS_LIVE),
            lookup(self.live(CARDS), _get_account_owners(accounts), "conta_id"),
            self._transactions(
                {ACCOUNTS: _get_account_owners(accounts)},
                risk=children,
                refunds=children,
            ),
            activity_features,
        )

    def _transactions(
        self,
        parents: Mapping[Entity, DataFrame],
        risk: bool,
        refunds: bool,
        named_by: DataFrame | None = None,
    ) -> DataFrame:
        """Build Silver transactions, joining child events while partitioned by transaction ID.

        Child events need no foreign key check: orphans either match nothing or are dropped with
        their transaction.
        """
        risk_events = self.latest(RISK_EVENTS) if risk else None
        refund_events = self.latest(REFUNDS) if refunds else None

        def join_child_events(df: DataFrame) -> DataFrame:
            df = star.with_risk(df, risk_events) if risk else df
            return star.with_refunds(df, refund_events) if refunds else df

        get_enriched_latest = partial(silver.checked_winners, by_id=join_child_events)
        get_latest = get_enriched_latest if risk or refunds else silver.sifted_winners
        return silver.trusted(
            self._checked(TRANSACTIONS, parents, named_by, get_latest), TRANSACTIONS
        )

    def _checked(
        self,
        entity: Entity,
        parents: Mapping[Entity, DataFrame],
        named_by: DataFrame | None = None,
        winners: Callable[..., DataFrame] = silver.checked_winners,
    ) -> DataFrame:
        """Check foreign keys, using ``parents`` where provided and adding their other columns."""

        def get_parent_keys(parent: Entity) -> DataFrame:
            if parent in parents:
                return parents[parent]
            return self.known_keys(parent, named_by=self.landing(entity))

        get_bronze = partial(self.deliveries, entity, named_by=named_by)
        return winners(get_bronze, entity, get_parent_keys)

    def _sample(self, entities: Iterable[Entity]) -> None:
        """Detect and cache the hot keys of several feeds concurrently."""
        map_concurrently(
            self.landing(TRANSACTIONS).sparkSession, entities, self._hot_keys
        )

    def _find_hot_keys(self, entity: Entity) -> dict[int, float]:
        return estimate_hot_key_shares(
            self.landing(entity),
            [entity.key],
            among=passes_all_rules(build_field_rules(entity)),
        )


def _get_account_owners(accounts: DataFrame) -> DataFrame:
    """Return every known account with its current owner, which is null for deleted accounts."""
    return accounts.selectExpr(
        "conta_id", f"if({_IS_LIVE}, cliente_id, NULL) AS cliente_id"
    )
