"""Synthetic labelled URLs, generated from word lists, for when no labelled data is available."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    pmod,
    when,
    xxhash64,
)

# Words typical of gambling, adult, pharmacy, advertising and scam sites, and of benign sites.
BLOCKED_WORDS = """casino poker bets betting slots jackpot roulette lottery adult porn xxx escort webcams
pills viagra pharma steroids ads adserver tracker popunder spam linkfarm payday replica warez
keygen phishing""".split()
BENIGN_WORDS = """news library museum science garden recipes school health travel weather history music
sport city press forum docs wiki theatre research books nature studio journal council market
language kitchen photo radio university archive north station cooking reading learning clothing
fishing printing housing camping marathon mathematics chemistry athletics animals parents
furniture bakery railway harbour orchestra hospital software hardware design charity""".split()
NEUTRAL_WORDS = "best top my online world hub daily now zone club".split()
_LETTERS = list(string.ascii_lowercase + "aeiou" * 2)


def generate_synthetic_urls(
    spark: SparkSession, n_rows: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate (url, blocked) rows, about a quarter of which contain a blocked word.

    That word is usually in the host and sometimes in the path. Many names are random letters, so
    that a model learns not to block unseen words.
    """

    def random_int(salt: int, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt)), lit(upper_bound)).cast("int")

    def random_choice(salt: int, choices: Sequence[str]) -> Column:
        return lit(choices)[random_int(salt, len(choices))]

    def random_benign_word(salt: int, choices: Sequence[str]) -> Column:
        letters = (random_choice(100 * salt + i, _LETTERS) for i in range(12))
        name = left(concat(*letters), 4 + random_int(100 * salt + 12, 9))
        return when(random_int(100 * salt + 13, 3) == 0, name).otherwise(
            random_choice(salt, choices)
        )

    blocked = random_int(0, 4) == 0
    in_path = random_int(1, 5) == 0
    site = when(blocked & ~in_path, random_choice(2, BLOCKED_WORDS)).otherwise(
        random_benign_word(2, BENIGN_WORDS)
    )
    page = when(blocked & in_path, random_choice(3, BLOCKED_WORDS)).when(
        in_path, random_benign_word(3, BENIGN_WORDS)
    )
    affix = random_benign_word(6, NEUTRAL_WORDS + BENIGN_WORDS)
    affix_side = random_int(5, 3)
    url = format_string(
        "https://%s%s.%s/%s%s%s",
        random_choice(4, ["", "www.", "m.", "blog."]),
        concat_ws(
            "-", when(affix_side == 0, affix), site, when(affix_side == 1, affix)
        ),
        random_choice(
            7, ["example.com", "example.net", "example.org", "test", "invalid"]
        ),
        random_choice(8, ["", "en/", "de/", "es/", "fr/"]),
        concat_ws("/", page, random_int(9, 10_000)),
        random_choice(10, ["", "/", ".html"]),
    )
    return spark.range(0, n_rows, 1, 1).select(
        url.alias("url"), blocked.alias("blocked")
    )
