"""Clustering of passages that mention the target term, to find recurring themes in the courts' reasoning.

Each mention is reduced to the normalized text of its own sentence, since neighbouring sentences cover other topics.
Courts reuse wording heavily, so sentences are deduplicated and weighted by frequency before k-means clustering.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.rules import PASSAGE_BEFORE
from docketry.functions.text import HAN
from docketry.models.phrases import phrases_of
from docketry.operators.groups import lookup, top_per_key
from docketry.plans.study import concordance
from docketry.schema import TARGET_TERM
from docketry.sources.storage import materialize, materialize_with_metrics

_COUNTS = ("n_passages", "n_upheld", "n_denied")
_ROWS_PER_THEME = 50


def _distinct_passages(decisions: DataFrame, term: str) -> DataFrame:
    """Deduplicate passages by normalized ``wording``, returning the ``_COUNTS`` and first mention of each."""
    prefix_length = F.least(F.col("start_at") - 1, F.lit(PASSAGE_BEFORE))
    before = F.regexp_extract(F.left("passage", prefix_length), r"[^。\n]*\z", 0)
    after = F.regexp_extract(
        F.substr("passage", prefix_length + len(term) + 1), r"\A[^。\n]*", 0
    )
    wording = F.trim(
        F.regexp_replace(F.concat_ws(" ", before, after), f"[^{HAN}]+", " ")
    )
    sentence = F.concat(before, F.lit(term), after).alias("sentence")
    return (
        concordance(decisions, term)
        .groupBy(wording.alias("wording"))
        .agg(
            F.count("*").alias("n_passages"),
            F.count_if(F.col("stance") == "upheld").alias("n_upheld"),
            F.count_if(F.col("stance") == "denied").alias("n_denied"),
            F.min(F.struct("doc_id", "mention_no", sentence, "passage")).alias("first"),
        )
    )


def cluster_passages(
    decisions: DataFrame, term: str = TARGET_TERM, n_themes: int = 12
) -> DataFrame:
    """Return each distinct wording around the term with its ``phrases`` and cluster ID (``theme``)."""
    wordings, metrics = materialize_with_metrics(
        _distinct_passages(decisions, term).withColumn(
            "phrases", phrases_of("wording")
        ),
        n_wordings=F.count("*"),
        n_passages=F.sum("n_passages"),
    )
    if metrics["n_wordings"] < 2 or n_themes < 2:
        return wordings.withColumn("theme", F.lit(0))
    hashed_df = HashingTF(
        inputCol="phrases", outputCol="held", numFeatures=2**13, binary=True
    ).transform(wordings)
    vectors = Normalizer(inputCol="held", outputCol="features").transform(hashed_df)
    # k-means initialization ignores weights, so replicate frequent wordings and split their weight across the copies.
    n_replicas = F.ceil(
        F.col("n_passages") * (_ROWS_PER_THEME * n_themes) / metrics["n_passages"]
    )
    points = vectors.select(
        "features",
        (F.col("n_passages") / n_replicas).alias("weight"),
        F.explode(F.sequence(F.lit(1), n_replicas)),
    )
    model = KMeans(k=n_themes, weightCol="weight", predictionCol="theme", seed=1).fit(
        points
    )
    return materialize(model.transform(vectors).drop("held", "features"))


def summarize_themes(
    decisions: DataFrame,
    term: str = TARGET_TERM,
    n_themes: int = 12,
    n_examples: int = 3,
) -> DataFrame:
    """Return themes numbered by descending frequency, with their counts and most representative distinct examples.

    An example's ``typicality`` is the mean cosine similarity of its phrases to those of all passages in the theme.
    """
    wordings = cluster_passages(decisions, term, n_themes)
    weights = wordings.select(
        "theme",
        "wording",
        "n_passages",
        F.try_divide(F.lit(1), F.sqrt(F.size("phrases"))).alias("weight"),
        F.explode("phrases").alias("phrase"),
    )
    centroids = weights.groupBy("theme", "phrase").agg(
        F.sum(F.col("weight") * F.col("n_passages")).alias("centre")
    )
    similarities = (
        lookup(weights, centroids, ["theme", "phrase"], "inner")
        .groupBy("wording")
        .agg(F.round(F.sum(F.col("weight") * F.col("centre")), 6).alias("closeness"))
    )
    scored_df = (
        wordings.select("wording", "theme", "first")
        .join(similarities, "wording", "left")
        .fillna(0.0)
    )
    examples = top_per_key(
        scored_df, ["theme"], [F.desc("closeness"), "wording"], n_examples, "example_no"
    )

    # One row per theme, so the unpartitioned window and the broadcast handle at most n_themes rows.
    themes = wordings.groupBy("theme").agg(
        *(F.sum(name).alias(name) for name in _COUNTS), F.min("wording").alias("least")
    )
    ranked_themes = themes.withColumn(
        "theme_no", F.row_number().over(Window.orderBy(F.desc("n_passages"), "least"))
    )
    typicality = (F.col("closeness") / F.col("n_passages")).alias("typicality")
    return examples.join(F.broadcast(ranked_themes), "theme").select(
        "theme_no", *_COUNTS, "example_no", "first.*", typicality
    )
