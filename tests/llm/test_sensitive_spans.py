"""Test secret and PII detection against reference regular expressions.

Every credential, address and account number here is either synthetic or a published
example.
"""

import hashlib
import random
import re
import string

import pytest

from lotline.llm.personal_data import find_personal_data
from lotline.llm.queries import personal_data_spans, secret_spans
from lotline.llm.secret_scan import find_secrets
from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, physical_plan


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
FRAGMENTS = [
    *(
        " ",
        " ",
        "\n",
        ".",
        "-",
        "+",
        "@",
        "_",
        "(",
        ")",
        "=",
        ":",
        '"',
        "é",
        "😀",
        "0",
        "7",
        "a",
    ),
    *(
        "a@b.c",
        "10.0.0.1",
        "256",
        "0255.",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "٣",
    ),
    *(
        "Token",
        "api_key=",
        "paſſword:",
        "secret: ",
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
    ),
]


def reference_spans(text: str | None, patterns: dict) -> list[tuple]:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_detected_spans(spark, detector, *texts: str) -> list[list[tuple]]:
    rows = detector(make_documents_df(spark, enumerate(texts))).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


@pytest.mark.parametrize(
    "find, kinds", [(find_personal_data, PII_PATTERNS), (find_secrets, SECRET_PATTERNS)]
)
def test_base_spans_match_reference_on_random_and_edge_case_rows(spark, find, kinds):
    rng = random.Random(11)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(3000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, None), (None, " ".join(texts))]
    actual = find(
        corpora.with_clashing_columns(make_documents_df(spark, rows), "spans")
    ).collect()
    corpora.assert_clashing_columns_preserved(actual, "spans")
    assert len(actual) == len(rows) and {span.kind for span in actual[-1].spans} >= set(
        kinds
    )
    for row in actual:
        assert [x[:3] for x in row.spans if x.kind in kinds] == reference_spans(
            row.text, kinds
        )
    assert find(make_documents_df(spark, [])).select("spans").collect() == []


@pytest.mark.parametrize(
    "job, kinds", [(personal_data_spans, PII_PATTERNS), (secret_spans, SECRET_PATTERNS)]
)
def test_sample_corpus_matches_reference(spark, sample, job, kinds):
    expected = []
    for doc_id, text in corpora.read_sample_rows(sample):
        spans = reference_spans(text, kinds)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        counts = (sum(span[1] == kind for span in spans) for kind in kinds)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(job(spark, sample).collect(), expected)


def test_long_repetitive_inputs_do_not_hang_or_overflow_stack(spark):
    long_texts = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000,
        "+1" + "(" * 300_000,
        "1." * 3 + "9" * 99,
    ]
    email = "a@b" + ".c" * 100_000
    assert collect_detected_spans(spark, find_personal_data, *long_texts, email) == [
        []
    ] * 5 + [[("email", email)]]
    assert collect_detected_spans(spark, find_secrets, "key " + "Zz" * 500_000) == [[]]


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "DE89370400440532013000": [("iban", "DE89370400440532013000")],
        "DE88370400440532013000": [],
        "SSN: 078-05-1120": [("ssn", "078-05-1120")],
        "ssn 000-05-1120": [],
        "part 078-05-1120": [],
        "routing number 123456780": [("routing", "123456780")],
        "routing number 123456789": [],
        "(212) 555-0100 is my phone": [("local_phone", "(212) 555-0100")],
        "call about order 212-555-0100": [],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100")],
    }
    assert collect_detected_spans(spark, find_personal_data, *cases) == list(
        cases.values()
    )


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = ["version 1.2.3.4", "at 1.2.3.4", "host 1.2.3.4"]
    spans_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    assert [row.spans[0].score for row in spans_df.collect()] == [0.55, 0.75, 1.0]
    assert not re.search("Python|Arrow|Exchange", physical_plan(spans_df))


def test_novel_secrets_require_unpredictable_string_and_sensitive_context(spark):
    secret = "q7Vx2LmZ9pRt4KwB8nYc3HdJ"
    identifier = "zorblatQuuxinator9Frobnitz"
    cases = {
        f"😀 Authorization: Bearer {secret}": [("novel", secret)],
        f"auth({secret}); auth({secret})": [("novel", secret)] * 2,
        f"the picture {secret}": [],
        f"key = {identifier}": [("novel", identifier)],
        f"zorblatQuuxinator, Quuxinator9Frobnitz; key = {identifier}": [],
        "key = defaultSessionManagerFactory2": [],
        "key = x1x1x1x1x1x1x1x1x1x1x1x1x1x1x1x1": [],
        "the key to internationalisation": [],
        f"token={secret}": [("assign", f"token={secret}")],
    }
    assert collect_detected_spans(spark, find_secrets, *cases) == list(cases.values())


def test_detects_nearly_all_random_credentials(spark):
    rng = random.Random(12)
    alphabet = string.ascii_letters + string.digits
    texts = [
        f"pwd {''.join(rng.choices(alphabet, k=rng.randint(16, 200)))}"
        for _ in range(300)
    ]
    assert sum(map(len, collect_detected_spans(spark, find_secrets, *texts))) >= 297
