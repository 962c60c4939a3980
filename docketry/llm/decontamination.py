"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Documents and items are normalised to templates, which replace such tokens with typed slots, and joined on hashes of
sliding windows (n-grams) over the templates. The windows that align an item with one document offset must fill its
slots consistently: each person or quantity in the item maps to one in the document. If slot values differ, enough words
must still match to make the template distinctive. A Bloom filter of the item windows drops nearly all document windows
before the join, so texts are not shuffled. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.rows import drop_rows, row_key, sanitize_text, join_sparse_results
from docketry.llm.tables import workspace
from docketry.operators.bloom import apply_bloom_filter
from docketry.operators.groups import lookup
from docketry.sources.storage import materialize

# Units of measure, time and currency.
UNITS = """
    mm cm km kg mg ml lb lbs oz mph ft meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters mile miles yard yards foot feet inch inches gram grams kilogram kilograms ton tons pound pounds ounce
    ounces liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week
    weeks month months year years dollar dollars cent cents euro euros yen yuan percent degree degrees $ € £ ¥ %
""".split()

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Words that are capitalised at the start of a sentence but are not names.
COMMON_SENTENCE_STARTERS = """
    a an the this that these those there it he she they we you his her their if when while after before how what which
    who where why in on at for of to with by and but or so then each every is are was were does do did find calculate
""".split()

# Matches a word, a single Chinese or Japanese character, a number with separators, or a currency or percent sign.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_TOKEN_PATTERN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]]+|[{_CJK_RANGE}%\p{{Sc}}]|[0-9]++(?:[.,][0-9]++)*+"

# Slot type codes. Templates encode all other words as their hashes.
_SLOTS = _NUMBER, _NAME, _UNIT = 1, 2, 3

_WINDOWS_PER_CHUNK = 128


def _template_code(token: Column, word: Column) -> Column:
    is_name = (
        (token != word)
        & (token != F.upper(token))
        & ~word.isin(COMMON_SENTENCE_STARTERS)
    )
    return (
        F.when(((word < ":") & (word >= "0")) | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(UNITS), _UNIT)
        .when(is_name, _NAME)
        .otherwise(F.xxhash64(word))
    )


def _build_templates(df: DataFrame, key: Column, text: Column) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and the corresponding ``template``."""
    tokens = df.select(
        key.alias("key"),
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    words = tokens.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )
    return words.select(
        "key", "words", F.zip_with("tokens", "words", _template_code).alias("template")
    )


def _hash_item_windows(
    items: DataFrame, id_col: str, text_col: str, window: int
) -> DataFrame:
    """Hash each item window three ways: by template, by exact words, and by template with names preserved, which
    matches lowercased copies.

    Short items use the largest power of two that fits as their width, to limit the window widths needed per document.
    """
    templates = _build_templates(
        items, row_key(id_col, text_col), sanitize_text(text_col)
    ).dropDuplicates(["key"])
    n_tokens = F.size("words")
    width = F.when(n_tokens >= window, window).otherwise(
        F.pow(2, F.length(F.bin(n_tokens)) - 1).cast("int")
    )
    with_widths = templates.where(n_tokens > 0).withColumns(
        {"item_tokens": n_tokens, "width": width}
    )
    windows = with_widths.withColumn(
        "item_start", F.explode(F.sequence(F.lit(1), n_tokens - F.col("width") + 1))
    )

    words, template = (
        F.slice(name, F.col("item_start"), F.col("width"))
        for name in ("words", "template")
    )
    with_names = F.zip_with(
        template,
        words,
        lambda code, word: F.when(code == _NAME, F.xxhash64(word)).otherwise(code),
    )
    return windows.select(
        F.col("key").alias("item"),
        "item_tokens",
        "item_start",
        "width",
        F.zip_with(
            template, words, lambda code, word: F.when(code.isin(*_SLOTS), word)
        ).alias("slots"),
        F.zip_with(
            template, words, lambda code, word: F.when(code != _NUMBER, word)
        ).alias("anchors"),
        F.explode(
            F.array_distinct(F.array(*map(F.xxhash64, (template, words, with_names))))
        ).alias("hash"),
    )


def _hash_document_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Compute the template ``hash`` of every window of the given widths. A token classified as a name may be an
    ordinary word in the item, so a window containing one gets a second row with the hash of its exact words.

    Texts are first split into overlapping chunks to avoid copying the whole document into every window row.
    """

    def build_chunk(offset: Column) -> Column:
        length = _WINDOWS_PER_CHUNK + max(widths) - 1
        slices = (
            F.slice(name, offset + 1, length).alias(name)
            for name in ("words", "template")
        )
        return F.struct(offset.alias("skipped"), *slices)

    offsets = F.sequence(F.lit(0), F.size("words"), F.lit(_WINDOWS_PER_CHUNK))
    chunks = templates.select("key", F.inline(F.transform(offsets, build_chunk)))
    n_windows = F.least(F.size("words") - F.col("width") + 1, F.lit(_WINDOWS_PER_CHUNK))
    windows = chunks.withColumn("width", F.explode(F.lit(widths))).where(n_windows > 0)
    windows = windows.withColumn("start", F.explode(F.sequence(F.lit(1), n_windows)))

    words, template = (
        F.slice(name, F.col("start"), F.col("width")) for name in ("words", "template")
    )
    hashes = F.array(
        F.xxhash64(template),
        F.when(F.array_contains(template, _NAME), F.xxhash64(words)),
    )
    return windows.withColumn("hash", F.explode(hashes)).where(F.isnotnull("hash"))


def _score_alignments(matches: DataFrame) -> DataFrame:
    """Score each alignment of an item with a document: the ``covered`` item tokens, the consistency of slot values,
    and the number of distinct non-numeric words (anchors) that match."""
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    tokens = matches.select(
        "*", offset, F.posexplode(F.arrays_zip("slots", "words", "anchors"))
    )
    slot, word, anchor = (F.col("col")[name] for name in ("slots", "words", "anchors"))
    alignments = tokens.groupBy("key", "item", "item_tokens", "offset").agg(
        F.sort_array(F.collect_set(F.col("item_start") + F.col("pos"))).alias(
            "covered"
        ),
        F.collect_set(
            F.when(slot.isNotNull(), F.col("col").dropFields("anchors"))
        ).alias("fillings"),
        F.size(F.collect_set(F.when(anchor == word, word))).alias("n_anchors"),
    )
    n_values = F.least(
        *(
            F.size(F.array_distinct(F.col("fillings")[side]))
            for side in ("slots", "words")
        )
    )
    return alignments.withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(n_values, F.size("fillings")), F.lit(1.0)
            ),
            "changed": F.col("fillings")["slots"] != F.col("fillings")["words"],
        }
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
    min_anchors: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find documents that contain benchmark items. Return a materialized table with one row per document and item.

    Case, punctuation and whitespace are ignored. An alignment is valid if its slot values map nearly one to one: on
    each side, the ratio of distinct values to distinct pairs is at least ``min_consistency``. If any slot value
    differs, the alignment must also match ``min_anchors`` distinct non-numeric words, because a bare sequence of
    numbers or names would match any table. An item has leaked if valid alignments cover at least ``min_tokens`` of its
    tokens or a ``min_coverage`` fraction of them. Items shorter than ``window``, down to one token, must match in full.

    The columns are ``row_key``, ``item_id``, ``coverage`` and ``reparameterised`` (a slot value differs). Pass the
    table to ``flag_leaks`` or ``drop_leaks``. Texts are never truncated. Null or empty text on either side matches
    nothing, duplicate rows count once, and the result is empty if either input is empty.
    """
    with workspace(docs.sparkSession) as scratch:
        index = scratch.table(
            _hash_item_windows(items, item_id_col, item_text_col, window)
        )
        n_hashes, widths = index.agg(F.count("*"), F.collect_set("width")).first()
        windows = _hash_document_windows(
            _build_templates(docs, row_key(id_col, text_col), sanitize_text(text_col)),
            widths or [window],
        )
        candidates = apply_bloom_filter(windows, index, F.col("hash"), n_hashes).select(
            "key",
            "hash",
            "width",
            (F.col("skipped") + F.col("start")).alias("start"),
            F.slice("words", F.col("start"), F.col("width")).alias("words"),
        )
        candidates = scratch.table(candidates)
        alignments = _score_alignments(
            lookup(candidates, index, ["hash", "width"], "inner", sized_by=candidates)
        )
        leaks = (
            alignments.where(F.col("consistency") >= min_consistency)
            .where(~F.col("changed") | (F.col("n_anchors") >= min_anchors))
            .where(
                (F.col("item_tokens") >= window)
                | (F.size("covered") == F.col("item_tokens"))
            )
            .groupBy(F.col("key").alias("row_key"), "item", "item_tokens")
            .agg(
                F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
                    "n_covered"
                ),
                F.bool_or("changed").alias("reparameterised"),
            )
            .withColumn("coverage", F.col("n_covered") / F.col("item_tokens"))
            .where(
                (F.col("n_covered") >= min_tokens) | (F.col("coverage") >= min_coverage)
            )
        )
        return materialize(
            leaks.select(
                "row_key",
                F.col("item.id").alias("item_id"),
                "coverage",
                "reparameterised",
            )
        )


def flag_leaks(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``contaminated``, sorted ``item_ids``, maximum ``coverage`` and ``reparameterised`` to every row.

    Existing columns with those names are replaced. Duplicate rows get the same flags; rows that only share an id are
    flagged independently. Few uncontaminated texts are shuffled.
    """
    per_document = leaks.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return join_sparse_results(
        docs,
        row_key(id_col, text_col),
        per_document,
        contaminated=F.col("coverage").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        coverage=F.coalesce("coverage", F.lit(0.0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )


def drop_leaks(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return drop_rows(docs, row_key(id_col, text_col), leaks)
