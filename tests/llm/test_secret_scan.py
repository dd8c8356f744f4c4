"""Tests for secret detection and redaction. All keys and passwords here are dummy values."""

from __future__ import annotations

import math
import random
import string
import uuid

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan
from tillbook.llm.secret_scan import (
    RANDOM_KIND,
    find_secrets,
    generate_training_tokens,
    redact_secrets,
    train_and_calibrate,
    train_markov_model,
)

ACCESS_KEY = "AKIA" + "Q7X2" * 4
HEX_SECRET = "0f3a9c" * 6
RANDOM_TOKEN = "qZ8vK2xW9jB4mT7yR1cL5nF3hG6d"


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(spark, [(n, prose(n, 200)) for n in range(20)])
    return train_and_calibrate(generate_training_tokens(docs))


def get_secret_spans(row, kind_filter=lambda kind: kind != RANDOM_KIND) -> list[tuple]:
    return [
        (hit.kind, hit.start, hit.end) for hit in row.secrets if kind_filter(hit.kind)
    ]


def test_rule_based_detection_matches_brute_force(spark, model):
    parts = [
        ACCESS_KEY,
        HEX_SECRET,
        "AKIA1",
        "abc",
        "Token",
        "API_key",
        "ſecret",
        "password",
        "hunter22x",
    ]
    parts += ["=", ": ", "'", '"', " ", "\n", "😀", "é"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(150)] + EDGE_CASE_TEXTS
    texts += [
        f"token={ACCESS_KEY}",
        f"secret: '{HEX_SECRET}'",
        "token=token: abcdefghij",
    ]
    result = collect_by_id(
        find_secrets(create_documents_df(spark, enumerate(texts)), model)
    )
    for n, text in enumerate(texts):
        assert get_secret_spans(result[n]) == brute_force.find_rule_secrets(text)
    assert get_secret_spans(result[len(texts) - 3]) == [
        ("assign", 6, 26),
        ("access", 6, 26),
    ]


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(200)
    ]
    non_secrets = [
        "AbstractBeanFactoryPostProcessor",
        "calculate_monthly_invoice_total",
        "MAXIMUM_RETRY_INTERVAL_SECONDS",
        "internationalization",
        "src/main/resources/templates",
        "4068516892505468",
        "https://tools.ietf.org/html/rfc5895",
        "https://example.org/forum/11227809/why-is-a-sorted-array-faster",
        "/usr/lib/x86_64-linux-gnu/libcrypto3",
        "Screenshot_20240517-093012",
        *(str(uuid.UUID(bytes=rng.randbytes(16), version=4)) for _ in range(100)),
        *(word for word in prose(99, 3000).replace(" ", "", 1500).split(".")),
    ]
    texts = [f"see {token} here" for token in keys + non_secrets]
    result = collect_by_id(
        find_secrets(create_documents_df(spark, enumerate(texts)), model)
    )
    flagged = [
        get_secret_spans(result[n], RANDOM_KIND.__eq__) == [(RANDOM_KIND, 4, 28)]
        for n in range(len(keys))
    ]
    assert sum(flagged) >= 196
    assert not any(result[n].secrets for n in range(len(keys), len(texts)))


def test_markov_score_is_log_likelihood_ratio_of_transitions(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        ("é", True),
        (None, True),
        ("ab", None),
    ]
    model = train_markov_model(
        spark.createDataFrame(samples, "token string, is_random boolean"), 1
    )
    [score] = spark.range(1).select(model.score(lit("ab"))).first()
    assert score == pytest.approx(math.log((3 / 68) / (1 / 67)), abs=1e-4)


def test_redaction_replaces_secret_spans_and_preserves_other_data(spark, model):
    rows = [
        (1, f"😀 token={ACCESS_KEY}﻿ and {RANDOM_TOKEN}"),
        (2, None),
        (None, HEX_SECRET),
        (3, ""),
        (3, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    redacted_df = redact_secrets(docs, model, "#")
    assert redacted_df.columns == docs.columns
    assert sorted((row.text or "-", row.secrets) for row in redacted_df.collect()) == [
        (text, "extra") for text in ("#", "-", "-", "-", "😀 token=#﻿ and #")
    ]
    assert redacted_df.filter("text IS NULL").count() == 1


def test_long_text_is_fully_scanned(spark, model):
    text = "é password=abcdefgh12 " * 20_000 + "a" * 5 + " " + ACCESS_KEY
    docs = create_documents_df(spark, [(1, text)])
    assert get_secret_spans(
        find_secrets(docs, model).first()
    ) == brute_force.find_rule_secrets(text)
    assert (
        redact_secrets(docs, model, "#").first().text
        == "é password=# " * 20_000 + "aaaaa #"
    )


def test_scan_handles_empty_input_and_avoids_python_udfs_and_shuffles(
    spark, sample_dir
):
    empty_df = create_documents_df(spark, [])
    model = train_and_calibrate(
        generate_training_tokens(with_conflicting_columns(empty_df))
    )
    assert find_secrets(empty_df, model).count() == 0
    plan = physical_plan(
        find_secrets(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
