from airstrata.functions.text import normalize_code, normalize_label
from tests.helpers import make_df, collect_tuples

TEXTS = [" Office ", "ÉCOLE", "İSTANBUL", "ΟΔΟΣ", "STRASSE ẞ", "\tTab ", "  ", "", None]


def test_normalize_label_lowercases_unicode_and_trims_only_ascii_spaces(spark):
    normalized_df = make_df(spark, [(text,) for text in TEXTS], "text string").select(
        normalize_label("text").alias("text")
    )
    assert normalized_df.dtypes == [("text", "string")]
    assert collect_tuples(normalized_df) == [
        ((text or "").strip(" ").lower() or None,) for text in TEXTS
    ]


def test_normalize_code_lowercases_only_ascii_letters(spark):
    codes_df = make_df(spark, [(" aB7 ",), ("ÉK\N{KELVIN SIGN}",)], "code string")
    assert collect_tuples(codes_df.select(normalize_code("code"))) == [
        ("ab7",),
        ("Ék\N{KELVIN SIGN}",),
    ]
