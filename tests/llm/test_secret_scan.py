"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df_from_texts, read_parquet_rows
from tests.support import assert_rows
from weighbridge.llm.queries import document_secrets
from weighbridge.llm.secret_scan import (
    CORE_RULES,
    RULES,
    SecretRule,
    find_candidate_texts,
    find_secrets,
    build_trigram_index,
)
from weighbridge.llm.trigram_query import build_trigram_query

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_ngram_query(text, query):
    return query is None or any(
        all(any(gram in text for gram in term) for term in clause) for clause in query
    )


def test_builds_trigram_queries_for_simple_patterns():
    def format_query(pattern):
        return sorted(
            sorted("|".join(sorted(term)) for term in clause)
            for clause in build_trigram_query(pattern)
        )

    assert format_query("abcd.*xyz") == [["abc", "bcd", "xyz"]]
    assert format_query("ab(c|de)") == [["abc"], ["abd", "bde"]]
    assert format_query("ab_?c") == [["ab_", "b_c"], ["abc"]]
    assert format_query("(?i)1a[23]") == [["1A2|1A3|1a2|1a3"]]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)*", "[^a]bc", r"\p{L}abc", "abc[a-z&&[^b]]", "(?iu)kkk"],
)
def test_pattern_without_required_trigrams_has_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_trigram_query_has_no_false_negatives_for_random_patterns():
    rng, n_rejected = random.Random(8), 0

    def generate_pattern(depth):
        atoms = ["a", "b", "ab", "bca", "[ab]", ".", "(?=a)"]
        parts = [
            (
                f"({rng.choice(['', '?i:'])}{generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"
                if depth and rng.random() < 0.3
                else f"(?:{rng.choice(atoms)})"
                + rng.choice(["", "", "", "?", "+", "*", "{2}", "{4}", "{1,2}"])
            )
            for _ in range(rng.randint(1, 4))
        ]
        return "".join(parts)

    texts = [
        "".join(rng.choices(["a", "b", "c", "ab", "A"], k=rng.randrange(12)))
        for _ in range(150)
    ]
    for regex in (generate_pattern(2) for _ in range(500)):
        query = build_trigram_query(regex)
        rejected = [text for text in texts if not matches_ngram_query(text, query)]
        assert not any(re.search(regex, text) for text in rejected), regex
        n_rejected += len(rejected)
    assert n_rejected > 10_000


def test_indexed_scan_matches_full_scan(spark, either_scale):
    rng = random.Random(9)
    pieces = [
        "PassWord",
        "passwd",
        "secret",
        "toKen",
        "to\u212aen",
        "API_key",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
    ]
    pieces += ["abc", "AKIA", "MADEUP00", "0123456789ab", "\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(pieces, k=rng.randrange(1, 20))) for _ in range(1500)
    ]
    texts += [
        "é" * 2040 + " " * shift + "AKIA" + "X" * 16 for shift in range(10, 20)
    ] + ["token=madeup " * 20_000]
    result_df = find_secrets(make_df_from_texts(spark, texts), CORE_RULES).drop("text")
    assert_rows(result_df, [(i, reference_spans(text)) for i, text in enumerate(texts)])


def test_candidates_require_all_trigrams_in_a_clause(spark):
    postings = build_trigram_index(
        make_df_from_texts(spark, ["AKI and KIA", "AKIA", "AKIA", "AKI", "akia", None])
    )
    assert find_candidate_texts(postings, [build_trigram_query("AKIA")]).count() == 2


def test_filtered_index_matches_deduplicated_subset_of_full_index(spark):
    rng, alphabet = random.Random(3), "abAB]^-&\\ é"
    trigrams = {"".join(rng.choices(alphabet[:-1], k=3)) for _ in range(150)}
    docs = make_df_from_texts(
        spark,
        [None, *(f"{i}{''.join(rng.choices(alphabet, k=200))}" for i in range(20))],
    )
    expected = [
        row
        for row in build_trigram_index(docs).distinct().collect()
        if row.trigram.decode("latin-1") in trigrams
    ]
    assert_rows(build_trigram_index(docs, trigrams), expected)


def test_indexed_rules_skip_non_candidate_texts(spark):
    # Java does not support Python's named-group syntax, so this pattern fails, but only when it is evaluated.
    rules = [CORE_RULES[1], SecretRule("tripwire", "needle(?P<name>x)")]
    key = "AKIA" + "X" * 16
    result_df = find_secrets(
        make_df_from_texts(spark, ["a candidate for no rule", key]), rules
    ).drop("text")
    assert_rows(result_df, [(0, []), (1, [("access", 0, 20)])])
    with pytest.raises(Exception, match="needle"):
        find_secrets(make_df_from_texts(spark, ["needlex"]), rules).collect()


def test_detects_known_formats_using_saved_index(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADE/UP==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "google_key": "AIza" + "X" * 35,
        "stripe_key": "sk_live_" + "X" * 24,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Bearer " + "X" * 20,
        "url_password": "://nobody:madeup@",
    }
    docs = make_df_from_texts(spark, [f"é {secret} é" for secret in secrets.values()])
    build_trigram_index(docs).distinct().write.parquet(str(tmp_path / "index"))
    result_df = find_secrets(
        docs, postings=spark.read.parquet(str(tmp_path / "index"))
    ).drop("text")
    assert_rows(
        result_df,
        [(i, [(kind, 2, 2 + len(secrets[kind]))]) for i, kind in enumerate(secrets)],
    )


def test_secret_counts_and_digests_match_reference(spark, data):
    expected = []
    for doc in read_parquet_rows(data):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [[span[0] for span in spans].count(kind) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_rows(document_secrets(spark, data).drop("spans"), expected)
