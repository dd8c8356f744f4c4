"""Detect and redact credentials using only built-in DataFrame functions.

Three regex rules match well-known formats. Other long tokens are scored by two character-level
Markov models, one trained on random strings and one on ordinary identifiers: a token that is much
more likely under the first is reported as a secret of kind `random`. The scan is a single pass of
narrow transformations, with no shuffle.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    format_string,
    from_json,
    get,
    initcap,
    length,
    lit,
    lower,
    percentile_approx,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.arrays import (
    evaluate_once,
    span_gaps,
    index_range,
    merge_spans,
    prefix_scan,
    span,
)
from tillbook.llm.sampling import bounded_sample, assign_fold
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture `group` holds the secret and must end where the match ends.

    Secrets shorter than `min_length` are dropped. If `hints` are given, a text that contains none
    of them cannot match, so the regex is skipped.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    hints: tuple[str, ...] = ()


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
        hints=(":", "="),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", min_length=16, hints=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{32,}", min_length=32),
)
RANDOM_KIND = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM_KIND)

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128

# Common words in identifiers, used to generate non-random training identifiers and paths.
IDENTIFIER_WORDS = """
    access account add address application array async auth back base buffer build by byte cache
    check child class click client close code column config connection context controller copy
    count create current data date default delete detail display document download element error
    event exception factory field file filter find first format from function get group handler
    header http id image index info input instance item json key label length library line list
    load local log manager map max message model module name network next node number object of
    option order output page parse path print process product project query queue read request
    response result row search server service session set size source sql start state status
    stream string system table task test text thread time to type update url user util value view
    window with worker write xml zone 1 2 8 10 32 64 256 2024
""".split()
# Common words in URLs and file paths.
ADDRESS_WORDS = """
    about api app archive article assets bin blob blog book com contact css dev dist doc docs edu en
    etc examples faq gov help home html images img include io issues java js lib main master media
    net news org pdf php pkg post pull python questions raw readme release rfc schema share site src
    static support tag tmp tools topics tree uploads usr v var web wiki www x
""".split()


@dataclass(frozen=True)
class MarkovModel:
    """Log ratios of P(next | previous) in random versus ordinary strings, indexed by ASCII bigram.

    A token that scores above `threshold` is classified as a secret.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 10.0

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an `ALPHABET` token in nats. Positive means random."""
        log_ratios = from_json(lit(str(list(self.log_ratios))), "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, pair: acc + log_ratios[pair],
        )


def train_markov_model(samples: DataFrame, smoothing: float = 0.5) -> MarkovModel:
    """Fit a model on the character bigrams of samples with `token` and boolean `is_random` columns.

    Samples with a null or with characters outside `ALPHABET` are ignored. With no samples, every
    token scores 0. At most two counts per bigram are collected to the driver.
    """
    pair_counts = (
        samples.filter(_is_valid_token())
        .select("is_random", explode(_encode_transitions(col("token"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    counts = Counter(
        {(is_random, pair): n for is_random, pair, n in pair_counts.collect()}
    )
    log_ratios = [0.0] * _ASCII_SIZE**2
    for prev_char in ALPHABET.encode():
        pairs = [prev_char * _ASCII_SIZE + next_char for next_char in ALPHABET.encode()]
        for is_random, sign in ((True, 1), (False, -1)):
            total = sum(counts[is_random, pair] + smoothing for pair in pairs)
            for pair in pairs:
                log_ratios[pair] += sign * math.log(
                    (counts[is_random, pair] + smoothing) / total
                )
    return MarkovModel(tuple(round(ratio, 4) for ratio in log_ratios))


def train_and_calibrate(samples: DataFrame, recall: float = 0.99) -> MarkovModel:
    """Train on 80% of the samples and calibrate the threshold on the held-out 20%.

    The threshold is the highest that achieves the target `recall` on the held-out random tokens,
    but never lower than the default.
    """
    samples = materialize(samples)
    held_out = assign_fold("token", 5) == 0
    model = train_markov_model(samples.filter(~held_out))
    positives = samples.filter(held_out & col("is_random") & _is_valid_token())
    [cutoff] = positives.select(
        percentile_approx(model.score(col("token")), 1 - recall)
    ).first()
    return replace(model, threshold=max(model.threshold, cutoff or 0.0))


def generate_training_tokens(
    docs: DataFrame, max_documents: int = 500, per_kind: int = 8000
) -> DataFrame:
    """Generate training samples for a corpus that has no labeled ones.

    Random samples are 20 to 40 characters of hash digests, in common key encodings. Ordinary ones
    are identifiers, paths, numbered names and UUIDs, plus up to `per_kind` long words from at most
    `max_documents` documents, so that the corpus vocabulary does not cause false positives.
    Hexadecimal keys have the same character distribution as UUIDs and are left to the `hex` rule.
    """
    ids = docs.sparkSession.range(per_kind)

    def random_int(upper_bound: Column | int, seed: int) -> Column:
        return pmod(F.hash("id", lit(seed)), lit(upper_bound))

    def sample_words(words: list[str], seeds: range) -> list[Column]:
        return [
            split(lit(" ".join(words)), " ")[random_int(len(words), seed)]
            for seed in seeds
        ]

    digest = sha2(col("id").cast("string"), 256)
    base64 = substring(F.base64(unhex(digest)), 1, 20 + random_int(21, 0))
    alphanumeric = translate(base64, "+/", "")
    encodings = [base64, translate(base64, "+/", "-_"), alphanumeric]
    encodings += [upper(alphanumeric), lower(alphanumeric)]

    parts = sample_words(IDENTIFIER_WORDS + ADDRESS_WORDS, range(1, 5))
    folders = sample_words(ADDRESS_WORDS, range(5, 8))
    number = substring(random_int(10**7, 8).cast("string"), 1, 1 + random_int(7, 9))
    uuid = regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    styles = [concat_ws(separator, *parts) for separator in ("_", "-", "/", "")]
    styles += [
        concat(parts[0], *map(initcap, parts[1:])),
        upper(concat_ws("_", *parts)),
    ]
    styles += [
        format_string("%s/%s/%s%s", *folders, number),
        format_string("/%s/%s/%s-%s", folders[0], number, *parts[:2]),
        format_string(
            "%s_%s%s-%s", *map(initcap, parts[:2]), number, random_int(100, 10)
        ),
        uuid,
        upper(uuid),
    ]

    word_pattern = f"(?<!{_TOKEN_CHARACTER})(?:[A-Z]?[a-z]{{8,40}}|[A-Z]{{8,40}})(?!{_TOKEN_CHARACTER})"
    corpus_words = (
        bounded_sample(docs.select("doc_id", "text"), "doc_id", max_documents)
        .select(
            explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("token")
        )
        .distinct()
        .orderBy(xxhash64("token"))
        .limit(per_kind)
    )

    def build_samples(formats: list[Column], is_random: bool) -> DataFrame:
        token = array(*formats)[col("id") % len(formats)]
        return ids.select(token.alias("token"), lit(is_random).alias("is_random"))

    case_variants = explode(array("token", upper("token")))
    corpus_samples = corpus_words.select(case_variants, lit(False))
    return (
        build_samples(encodings, True)
        .union(build_samples(styles, False))
        .union(corpus_samples)
    )


def find_secrets(
    docs: DataFrame, model: MarkovModel, min_length: int = 16
) -> DataFrame:
    """Add a `secrets` array of `start`, `end` and `kind`, sorted by start and then `KINDS` order.

    Offsets are zero-based code points and ends are exclusive. `match_start` is the offset of the
    full match, which for an assignment is the name before the secret. Each rule yields its leftmost
    non-overlapping matches. The model scores each token of at least `min_length` characters that
    contains a letter, and reports it if it exceeds the threshold and no rule matched the same span.

    Null and empty texts have no secrets. Each row is scanned independently and in full, regardless
    of length, so duplicate rows get identical results and empty input gives empty output. An
    existing `secrets` column is overwritten.
    """
    text = coalesce("text", lit(""))
    token_rule = SecretRule(
        RANDOM_KIND, f"{_TOKEN_CHARACTER}{{{min_length},}}+", min_length
    )
    rule_hits = concat(*(_find_rule_matches(text, rule) for rule in RULES))
    model_hits = F.filter(
        _find_rule_matches(text, token_rule),
        lambda hit: hit["value"].rlike("[A-Za-z]")
        & (model.score(hit["value"]) > model.threshold),
    )

    def deduplicate_hits(hits: Column) -> Column:
        def should_keep(hit: Column, i: Column) -> Column:
            previous_hits = [get(hits, i - lag) for lag in range(1, len(KINDS))]
            previous_spans = array(
                *(span(prev["start"], prev["end"]) for prev in previous_hits)
            )
            is_duplicate = array_contains(
                previous_spans, span(hit["start"], hit["end"])
            )
            return (hit["rank"] != KINDS.index(RANDOM_KIND)) | ~is_duplicate

        return transform(
            F.filter(hits, should_keep),
            lambda hit: struct(
                hit["start"].alias("start"),
                hit["end"].alias("end"),
                lit(list(KINDS))[hit["rank"]].alias("kind"),
                hit["match_start"].alias("match_start"),
            ),
        )

    return docs.withColumn(
        "secrets",
        evaluate_once(sort_array(concat(rule_hits, model_hits)), deduplicate_hits),
    )


def redact_secrets(
    docs: DataFrame, model: MarkovModel, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace each merged span of secrets in `text` with `marker`, preserving rows and nulls."""
    row, secrets = col("row"), col("secrets")
    scanned = find_secrets(docs.select(struct("*").alias("row"), "text"), model)
    spans = merge_spans(transform(secrets, lambda hit: span(hit["start"], hit["end"])))

    # UTF-32 is fixed-width, so a segment can be sliced without scanning from the start of the text.
    # The decoder strips one leading byte order mark, so prepend one to each segment.
    def redact_spans(utf32_text: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            segment = substring(
                utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

        return array_join(
            transform(span_gaps(spans, length("text")), extract_segment), marker
        )

    redacted_text = when(
        size(secrets) > 0, evaluate_once(encode("text", "UTF-32"), redact_spans)
    )
    redacted_row = row.withField("text", coalesce(redacted_text, "text"))
    return scanned.select(redacted_row.alias("row")).select("row.*")


def _is_valid_token() -> Column:
    return col("token").rlike(rf"\A{_TOKEN_CHARACTER}+\z")


def _encode_transitions(token: Column) -> Column:
    """Encode each ASCII character bigram as a single integer."""

    def encode_bigrams(characters: Column) -> Column:
        return transform(
            index_range(lit(1), size(characters)),
            lambda i: F.ascii(characters[i - 1]) * _ASCII_SIZE + F.ascii(characters[i]),
        )

    return evaluate_once(split(token, ""), encode_bigrams)


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return the `start`, kind `rank`, `end`, `value` and `match_start` of a rule's secrets.

    Spark has no function that returns the offsets of all regex matches. The matches and the gaps
    between them cover the text exactly, so the cumulative sum of their lengths gives each match's
    end offset.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, rule.pattern)).otherwise(array())
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def build_hit(match: Column, end: Column) -> Column:
            value = (
                regexp_extract(match, rule.pattern, rule.group) if rule.group else match
            )
            return struct(
                (end - length(value)).alias("start"),
                lit(KINDS.index(rule.kind)).alias("rank"),
                end.alias("end"),
                value.alias("value"),
                (end - length(match)).alias("match_start"),
            )

        hits = zip_with(matches, prefix_scan(lengths, operator.add), build_hit)
        return F.filter(hits, lambda hit: length(hit["value"]) >= rule.min_length)

    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    if rule.hints:
        has_hint = array_contains(
            array(*(text.contains(hint) for hint in rule.hints)), True
        )
        matches = when(has_hint, matches).otherwise(array())
    return evaluate_once(matches, locate_matches)
