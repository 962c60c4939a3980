"""Helpers for building small document DataFrames in tests. All text is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = """
    row row_key key id rank digest kept Score margin lang_pred block tie size paths pii pieces coverage decoded n_tokens
    toxic _key_hash a.b back`tick
""".split()


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``n_partitions`` partitions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: Iterable[str] = "ka lo mi nu pe ré sü ta vo zi".split(),
) -> str:
    return " ".join(
        "".join(rng.choices(list(syllables), k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)
