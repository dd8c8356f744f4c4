"""Find and remove benchmark passages in training documents, using only DataFrame functions.

Hashes of the benchmark's word windows (n-grams) are broadcast as a size-bounded membership filter.
Documents are scanned once, and each window probes the filter in the scan stage. Only candidate
matches leave that stage, to be verified against the exact words. Each match carries a digest of its
window's item list rather than the list itself, which is looked up once per distinct set of matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    evaluate_once,
    total_span_length,
    span_gaps,
    index_range,
    merge_spans,
    span,
)
from tillbook.llm.sieve import MAX_FILTER_BYTES, MembershipFilter, prefiltered_anti_join
from tillbook.operators.skew import dimension_join
from tillbook.sources.scratch import materialize

# Words are delimited by ASCII control characters, spaces and punctuation.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_CASED_WORD_START = f"(?=[A-Z]|[^{_SEPARATORS}])(?<![A-Z]|[^{_SEPARATORS}])"
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def normalised_words(text: Column) -> Column:
    """Split a text into words, lowercasing only A-Z. Null gives an empty array."""
    text = coalesce(text, lit(""))
    lowercased = when(F.length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window's `words` and the string ids of the `items` that contain it.

    An item shorter than `window_size` produces one window, and an item with no words produces none.
    """
    words = col("words")
    starts = index_range(lit(0), greatest(size(words) - window_size + 1, lit(1)))
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item"),
            normalised_words(col("text")).alias("words"),
        )
        .filter(size(words) > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice(words, col("start") + 1, window_size).alias("words"))
        .agg(collect_set("item").alias("items"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_broadcast_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, contaminated `spans`, `n_hit` and sorted `items`.

    A word is contaminated if it falls within any occurrence of a benchmark window. Spans are merged,
    zero-based word ranges with exclusive ends. Null and empty texts have no words, in either table.
    An item with a null id still matches but is not listed. Rows are deduplicated on id and text, a
    null `doc_id` is treated like any other id, and other columns are ignored. Either table may be
    empty. Each text is scanned in full and needs about ten times its size in task memory.
    """
    windows = _materialize_windows(benchmark, window_size)
    list_digests = col("lists")
    match_set_key = sha2(array_join("lists", ""), 256)
    matches = materialize(
        _match_windows(docs, windows, max_broadcast_bytes).withColumn(
            "mixture", match_set_key
        )
    )
    match_sets = matches.select("mixture", list_digests).distinct()
    exploded_digests = match_sets.select("mixture", explode(list_digests).alias("list"))
    items = materialize(
        dimension_join(
            exploded_digests, windows.select("list", "items").distinct(), ["list"]
        )
        .select("mixture", explode("items").alias("item"))
        .groupBy("mixture")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    return dimension_join(matches, items, ["mixture"], "left").select(
        "doc_id",
        "n_words",
        "spans",
        total_span_length(col("spans")).alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. Columns are unchanged."""
    contaminated = _materialize_spans(docs, benchmark, window_size)
    return prefiltered_anti_join(_with_join_key(docs), contaminated, ["key"]).select(
        "row.*"
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Remove contaminated words and their trailing separators from `text`. No rows are dropped."""
    text, spans = col("row.text"), col("spans")

    def remove_spans(parts: Column) -> Column:
        clean_ranges = transform(
            span_gaps(spans, size(parts) - 1),
            lambda gap: index_range(gap.start, gap.end),
        )
        words = transform(flatten(clean_ranges), lambda i: parts[i + 1])
        return concat(substring(parts[0], 2, 1 << 30), array_join(words, ""))

    # Prepend a space so that part 0 is never a word and part i + 1 starts with word i.
    cleaned_text = evaluate_once(
        split(concat(lit(" "), text), _CASED_WORD_START), remove_spans
    )
    row = col("row").withField(
        "text", when(spans.isNull(), text).otherwise(cleaned_text)
    )
    joined = dimension_join(
        _with_join_key(docs),
        _materialize_spans(docs, benchmark, window_size),
        ["key"],
        "left",
    )
    return joined.select(row.alias("row")).select("row.*")


def _with_join_key(docs: DataFrame) -> DataFrame:
    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    return docs.select(join_key.alias("key"), struct("*").alias("row"))


def _materialize_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Materialize the join `key` and `spans` of each contaminated document."""
    matches = _match_windows(
        docs, _materialize_windows(benchmark, window_size), MAX_FILTER_BYTES
    )
    join_key = struct("doc_id", "text_hash").alias("key")
    return materialize(matches.filter(size("lists") > 0).select(join_key, "spans"))


def _materialize_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    window_hash = aggregate(
        "words", _initial_hash(), lambda acc, word: xxhash64(acc, word)
    )
    return materialize(
        build_benchmark_windows(benchmark, window_size).select(
            window_hash.alias("hash"),
            array_join("words", " ").alias("passage"),
            size("words").alias("length"),
            sha2(to_json("items"), 256).alias("list"),
            "items",
        )
    )


def _match_windows(
    docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return each document's verified `spans` and the digests of the matching item `lists`."""
    lengths = sorted(windows.select(collect_set("length")).first()[0]) or [1]
    hash_filter = MembershipFilter.of(windows, col("hash"), max_broadcast_bytes)
    start = col("start")
    length = col("length")
    is_candidate = col("passes")
    words = F.slice("words", start + 1, lit(lengths)[col("choice")])
    # Also keep the first probe row of every text, so documents with no match are still reported.
    candidates = materialize(
        hash_filter.probe(_build_probe_rows(docs, lengths), col("probe"), "passes")
        .filter(is_candidate | (start + col("choice") == 0))
        .withColumn("n_words", size("words").cast("long"))
        .select(
            *_DOCUMENT_COLUMNS,
            start,
            when(is_candidate, array_join(words, " ")).alias("passage"),
        )
    )
    verified = dimension_join(candidates.dropna(subset="passage"), windows, ["passage"])
    return (
        verified.select(
            *_DOCUMENT_COLUMNS, span(start, start + length).alias("span"), "list"
        )
        .unionByName(
            candidates.filter(start == 0).select(_DOCUMENT_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy(_DOCUMENT_COLUMNS)
        .agg(
            merge_spans(collect_set("span")).alias("spans"),
            sort_array(collect_set("list")).alias("lists"),
        )
    )


def _initial_hash() -> Column:
    """Return the hash seed. Windows are hashed word by word so all lengths reuse prefix hashes."""
    return lit(0).cast("long")


def _build_probe_rows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Build a row per word and window length. A text's rows share its word array without copying."""
    words = normalised_words(col("text")).alias("words")
    starts = (
        docs.select("doc_id", xxhash64("text").alias("text_hash"), words)
        # An outer explode keeps texts with no words and stops Spark from tokenizing each text twice.
        .select("*", posexplode_outer("words").alias("start", "word")).withColumns(
            {"start": coalesce("start", lit(0)), "hash_0": _initial_hash()}
        )
    )
    for n in range(max(lengths)):
        next_hash = xxhash64(f"hash_{n}", get("words", col("start") + n))
        starts = starts.withColumn(f"hash_{n + 1}", next_hash)
    hashes = array(*(f"hash_{n}" for n in lengths))
    return starts.select("*", posexplode(hashes).alias("choice", "probe"))
