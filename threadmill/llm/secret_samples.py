"""Synthetic labelled samples for training the secret scanner when no user-provided training data is available."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.literals import nested_literal

# Alphabets commonly used to encode keys and tokens.
RANDOM_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase + "+/",
    digits + ascii_uppercase + ascii_lowercase + "-_",
)

# Vocabulary typical of identifiers, paths and long non-secret words.
IDENTIFIER_WORDS = """
    abstract access account adapter address analysis application archive array async attribute authentication
    background backup batch buffer builder button cache callback category channel checkout child click client
    column comment component config connection container context controller count create current customer database
    default delete description dialog directory display document download dynamic element employee engine error
    event exception execute export factory feature field filter format framework function gateway generate get
    graph group handler header height helper history image import index information initialize input interface
    international invoice item job json keyboard language layout length library license listener loader local
    manager mapping maximum memory message method module navigation network node notification number object option
    order output package parameter parser payment permission platform plugin policy product profile project
    property provider public query queue reader record registry release repository request resource response result
    review schedule schema search security sequence server service session settings shipping size snapshot source
    status storage stream string subscription switch system table template thread timeout transaction type update
    user utility validate value version view visible weight widget window workflow wrapper zone
""".split()
SEPARATORS = ("", "", "", "_", "_", "-", "/", "__", "--")


def generate_bootstrap_samples(
    spark: SparkSession, samples_per_class: int = 4_000
) -> DataFrame:
    """Generate ``sample`` and ``is_secret`` rows: random strings (secrets) and identifiers in common naming styles."""
    ids_df = spark.range(0, samples_per_class, numPartitions=1)
    secrets_df = ids_df.select(
        _random_string().alias("sample"), F.lit(True).alias("is_secret")
    )
    return secrets_df.union(ids_df.select(_identifier(), F.lit(False)))


def _deterministic_index(num_choices: Column | int, *salts: Column | str) -> Column:
    """Return an index in ``[0, num_choices)`` by hashing the row id with ``salts``."""
    return F.pmod(F.xxhash64("id", *map(F.lit, salts)), num_choices).cast("int")


def _deterministic_choice(
    options: list[str] | tuple[str, ...], *salts: Column | str
) -> Column:
    return nested_literal(options, "array<string>")[
        _deterministic_index(len(options), *salts)
    ]


def _random_string() -> Column:
    alphabet = _deterministic_choice(RANDOM_ALPHABETS, "alphabet")
    positions = F.sequence(F.lit(1), 20 + _deterministic_index(28, "length"))
    return F.array_join(
        F.transform(
            positions,
            lambda pos: F.substring(
                alphabet, 1 + _deterministic_index(F.length(alphabet), pos), 1
            ),
        ),
        "",
    )


def _identifier() -> Column:
    """Generate an identifier of two to five words or numbers, in lower, title or upper case, with one separator type."""
    case_style = _deterministic_index(5, "case")

    def build_part(pos: Column) -> Column:
        word = _deterministic_choice(IDENTIFIER_WORDS, "word", pos)
        number = F.left(
            _deterministic_index(10**9, "number", pos).cast("string"),
            1 + _deterministic_index(9, "digits", pos),
        )
        cased_word = (
            F.when(case_style < 2, word)
            .when(case_style < 4, F.initcap(word))
            .otherwise(F.upper(word))
        )
        return F.when(_deterministic_index(8, "numeric", pos) == 0, number).otherwise(
            cased_word
        )

    parts = F.transform(
        F.sequence(F.lit(1), 2 + _deterministic_index(4, "parts")), build_part
    )
    return F.replace(
        F.array_join(parts, " "),
        F.lit(" "),
        _deterministic_choice(SEPARATORS, "separator"),
    )
