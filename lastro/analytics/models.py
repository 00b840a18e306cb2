"""Spark ML models on the Gold tables: refund propensity, segment imputation and client clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from lastro.functions.measures import signed_log
from lastro.functions.sql import array_of, literal, is_in
from lastro.operators.frames import with_columns, summarize
from lastro.runtime.scratch import materialize

# Transaction columns available before any refund, and the categorical features derived from them.
REFUND_INPUT_COLUMNS = (
    "tipo_transacao",
    "status_transacao",
    "data_transacao",
    "valor",
    "nivel_risco",
    "quantidade_eventos_risco",
)
REFUND_PREDICTORS = {
    "kind": "tipo_transacao",
    "status": "status_transacao",
    "hour_band": "hour(data_transacao) DIV 3",
    "amount_band": f"floor({signed_log('valor')})",
    "risk": "concat(nivel_risco, '/', quantidade_eventos_risco > 0)",
}

SEGMENTS = ("VAREJO", "ALTA_RENDA", "EMPRESARIAL")
SEGMENT_PREDICTORS = (
    "quantidade_contas",
    "quantidade_cartoes",
    "saldo_total",
    "limite_credito_total",
    "limite_cartao_total",
    "quantidade_transacoes",
    "valor_total_transacionado",
    "ticket_medio",
)

CLUSTER_FEATURES = (
    "saldo_total",
    "limite_cartao_total",
    "quantidade_transacoes",
    "ticket_medio",
)
_CLUSTER_SEEDS = range(10)


def train_refund_model(fact: DataFrame) -> PipelineModel:
    """Fit a logistic regression for ``possui_estorno``, or a constant model if a class is missing.

    Transactions with identical features and label are aggregated into one weighted example, so the
    fact table is scanned once and the cost of a solver iteration does not grow with its size.
    """
    train_df = materialize(
        summarize(
            with_columns(fact, **REFUND_PREDICTORS, label="double(possui_estorno)"),
            [*REFUND_PREDICTORS, "label"],
            weight="count(*)",
        )
    )
    min_label, max_label, total_weight = train_df.selectExpr(
        "min(label)", "max(label)", "sum(weight)"
    ).first()
    if min_label == max_label:
        return _constant_model("probabilidade", min_label or 0.0)
    feature_cols = list(REFUND_PREDICTORS)
    stages = [
        FeatureHasher(
            inputCols=feature_cols,
            categoricalCols=feature_cols,
            outputCol="features",
            numFeatures=4096,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=1 / total_weight,
            standardization=False,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_refunds(model: PipelineModel, fact: DataFrame) -> DataFrame:
    """Add the refund probability as ``probabilidade``. Null and unseen feature values are ignored."""
    scored = model.transform(with_columns(fact, **REFUND_PREDICTORS))
    if "probability" in scored.columns:
        scored = scored.withColumn("probabilidade", vector_to_array("probability")[1])
    return scored.select(*fact.columns, "probabilidade")


def refund_propensity(fact: DataFrame, cutoff_date: date, model_path: str) -> DataFrame:
    """Train on transactions before ``cutoff_date``, save the model, and score the rest."""
    is_before_cutoff = f"data_transacao < {literal(cutoff_date)}"
    model = train_refund_model(fact.filter(is_before_cutoff))
    model.save(model_path)
    return score_refunds(model, fact.filter(f"NOT ({is_before_cutoff})"))


def predict_segments(features: DataFrame) -> DataFrame:
    """Predict segments for unlabeled clients and for a 25% holdout of the labeled ones.

    The train/test split is based on the surrogate key, so it is deterministic across runs.
    """
    is_labeled = f"{is_in('segmento_cliente', SEGMENTS)} IS TRUE"
    is_holdout = is_in("left(cliente_sk, 1)", "0123")
    log_magnitudes = {
        f"_size_{name}": f"log1p(abs({name}))" for name in SEGMENT_PREDICTORS
    }
    zero_flags = {f"_sign_{name}": f"double({name} = 0)" for name in SEGMENT_PREDICTORS}
    clients = with_columns(
        features,
        **log_magnitudes,
        **zero_flags,
        conjunto=f"CASE WHEN NOT ({is_labeled}) THEN 'SEM_ROTULO' WHEN {is_holdout} THEN 'TESTE' END",
    )

    label_expr = f"double(array_position({array_of(SEGMENTS)}, segmento_cliente) - 1)"
    train_df = with_columns(clients.filter("conjunto IS NULL"), label=label_expr)
    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        model = _constant_model("prediction", min_label or 0.0)
    else:
        assembler = VectorAssembler(
            inputCols=[*log_magnitudes, *zero_flags], outputCol="features"
        )
        classifier = LogisticRegression(family="multinomial", regParam=0.001, tol=1e-4)
        model = Pipeline(stages=[assembler, classifier]).fit(train_df)

    return model.transform(clients.filter("conjunto IS NOT NULL")).selectExpr(
        "cliente_id",
        "conjunto",
        "segmento_cliente",
        f"{array_of(SEGMENTS)}[int(prediction)] AS segmento_previsto",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the holdout accuracy of the model and of a majority-class baseline."""
    segment_counts = summarize(
        predictions.filter("conjunto = 'TESTE'"),
        ["segmento_cliente"],
        clients="count(*)",
        right="count_if(segmento_previsto = segmento_cliente)",
    )
    return summarize(
        segment_counts,
        [],
        clientes_teste="coalesce(sum(clients), 0)",
        acuracia="sum(right) / sum(clients)",
        acuracia_segmento_mais_comum="max(clients) / sum(clients)",
    )


def train_client_clusters(features: DataFrame, max_clusters: int = 5) -> PipelineModel:
    """Fit a scaler and a k-means model on client holdings and spending.

    K-means can produce an empty cluster, in which case it is retried with another seed.
    """
    assembler = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="point")
    points = _cluster_features(features)
    num_clusters = (
        points.select(*CLUSTER_FEATURES).distinct().limit(max_clusters).count()
    )
    if num_clusters < 2:
        return _constant_model("grupo", 0)

    points = assembler.transform(points)
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features").fit(
        points
    )
    for seed in _CLUSTER_SEEDS:
        kmeans = KMeans(
            k=num_clusters, predictionCol="grupo", seed=seed, maxIter=100, tol=0.01
        )
        kmeans_model = kmeans.fit(scaler.transform(points))
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) == num_clusters:
            break
    return PipelineModel([assembler, scaler, kmeans_model])


def assign_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Assign each client to a cluster using a model from ``train_client_clusters``."""
    return model.transform(_cluster_features(features)).select("cliente_id", "grupo")


def _cluster_features(features: DataFrame) -> DataFrame:
    return features.selectExpr(
        "cliente_id", *(f"{signed_log(c)} AS {c}" for c in CLUSTER_FEATURES)
    )


def _constant_model(output_col: str, value: float) -> PipelineModel:
    """Build a model that always predicts ``value``, as a fallback for degenerate training data."""
    statement = f"SELECT *, {literal(value)} AS {output_col} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
