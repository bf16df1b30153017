"""Test prefix hashes against direct string comparison. All texts are synthetic."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from platemark.llm.fingerprints import (
    common_extension,
    compare_texts,
    spans_equal,
    with_fingerprint,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df


def test_spans_and_extensions_match_string_comparison(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        text, other = (
            "".join(rng.choices("aaaaaaaaé😀\0", k=rng.randrange(30))) for _ in "ab"
        )
        rows.append(
            (text, rng.randrange(-1, 12), other, rng.randrange(12), rng.randrange(5))
        )
    pairs_df = make_df(
        spark,
        "a string, i int, b string, j int, n int",
        [*rows, (None, None, "", 0, 0)],
    )
    result = pairs_df.select(
        "*",
        common_extension("a", "i", "b", "j"),
        spans_equal("a", "i", "b", "j", F.col("n")),
    )
    for a, i, b, j, n, extension, is_equal in result.collect():
        if i is not None and 0 <= i <= len(a) and j <= len(b):
            assert extension == len(commonprefix([a[i:], b[j:]]))
            assert is_equal == (a[i : i + n] == b[j : j + n] and i + n <= len(a))
        else:
            assert (extension, is_equal) == (None, False)


def test_similarity_uses_common_prefix_and_suffix(spark):
    # A Thue-Morse string and its complement collide under any polynomial hash modulo 2**64.
    thue_morse = "".join("aA"[i.bit_count() % 2] for i in range(4096))
    long_text = "long text " * 200_000
    expected = {
        ("abcdef", "abcdXY"): (4, 0, 4 / 6),
        ("ab😀def", "abdef"): (2, 3, 5 / 6),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("same", "same"): (4, 0, 1.0),
        (None, ""): (0, 0, 1.0),
        ("\0", None): (0, 0, 0.0),
        (thue_morse, thue_morse.swapcase()): (0, 0, 0.0),
        (long_text + "!", long_text + "?"): (
            len(long_text),
            0,
            len(long_text) / (len(long_text) + 1),
        ),
    }
    pairs_df = make_df(spark, "a string, b string", list(expected))
    for a, b, (fingerprint, (other_match, self_match)) in pairs_df.select(
        "*", compare_texts("a", "b", "a")
    ).collect():
        assert other_match[1:] == expected[a, b]
        assert (fingerprint == other_match.fingerprint) == (other_match.likeness == 1)
        assert (self_match.fingerprint, self_match.likeness) == (fingerprint, 1)


def test_fingerprint_depends_only_on_text(spark):
    texts = ["ab", "ba", None, "ab", "", "x" * 700_000, "ab", "ab\0"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    result = with_fingerprint(docs.coalesce(1)).collect()
    assert len({(row.text or "", row.fingerprint) for row in result}) == 5
    assert len({row.fingerprint for row in result}) == 5 and len(result) == len(texts)
    assert_conflicting_columns_preserved(result)
    assert with_fingerprint(documents(spark, [])).collect() == []
