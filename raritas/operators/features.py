"""Feature preparation and multi-hot token encoding of the card metadata.

``prepare_rows`` applies the row filters and derives the count and label
columns in one projection.  ``TokenVocabulary`` is the fitted state of the
multi-hot encoder: the distinct tokens of each list family among the kept
rows.  Fitting is one ``explode`` + ``groupBy`` (combined map-side); only the
vocabulary -- bounded by ``MAX_TOKENS`` -- is collected.  Encoding is then a
single shuffle-free projection of ``array_contains`` tests.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raritas.functions.columns import first_item, ordinal, split_list

#: Families encoded as 0/1 columns, in column order: (family, source column).
TOKEN_FAMILIES = (
    ("color", "colors"),
    ("color_identity", "color_identity"),
    ("type", "types"),
    ("supertype", "supertypes"),
)

#: Upper bound on the number of token columns; the vocabulary is collected to
#: the Spark driver and becomes the table schema, so it must stay small.
MAX_TOKENS = 5000

#: Columns of the prepared feature table before the token columns.
BASE_COLUMNS = ("meta_id", "cmc", "collector_number", "num_colors", "year",
                "num_types", "text_length", "subtypes", "image_path",
                "num_supertypes", "rarity_numeric")

NUMERIC_FEATURES = ("cmc", "num_colors", "text_length", "year", "num_types",
                    "num_supertypes", "rarity_numeric")


def prepare_rows(meta: DataFrame, max_cost: float = 20.0) -> DataFrame:
    """Filter the metadata and derive counts, image path and ordinal label.

    Keeps rows with ``cmc <= max_cost`` (null and NaN fail), a non-empty first
    image path, and non-null year and rarity.  Adds ``_list_<family>`` arrays
    used by the encoder; :func:`feature_columns` drops them.
    """
    lists = {fam: split_list(src) for fam, src in TOKEN_FAMILIES}
    kept = meta.withColumn("image_path", first_item("image_paths", ";")).where(
        (F.col("cmc") <= F.lit(max_cost)) & (F.col("image_path") != "")
        & F.col("year").isNotNull() & F.col("rarity").isNotNull())
    return kept.select(
        "meta_id", "cmc", "collector_number",
        F.size(lists["color"]).cast("int").alias("num_colors"),
        "year",
        F.size(lists["type"]).cast("int").alias("num_types"),
        "text_length", "subtypes", "image_path",
        F.size(lists["supertype"]).cast("int").alias("num_supertypes"),
        ordinal("rarity").alias("rarity_numeric"),
        *[lists[fam].alias(f"_list_{fam}") for fam, _ in TOKEN_FAMILIES])


def token_long_form(rows: DataFrame, keys: Sequence[str] = ("meta_id",)) -> DataFrame:
    """(row key columns..., family, token) for every list element of ``rows``."""
    pairs = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.col(f"_list_{fam}").alias("tokens"))
        for fam, _ in TOKEN_FAMILIES])
    return rows.select(*keys, F.inline(pairs)).select(
        *keys, "family", F.explode("tokens").alias("token"))


def fit_vocabulary_frame(rows: DataFrame) -> DataFrame:
    """Distinct tokens per family, case variants merged under the smallest.

    Columns: family, token, position (1-based over all token columns,
    families in encoding order, tokens in code-point order), column_name.

    Many cards share their lists, so only the different ones are taken apart.
    """
    lists = rows.select(*[f"_list_{fam}" for fam, _ in TOKEN_FAMILIES]).distinct()
    family_rank = F.create_map(*[x for i, (fam, _) in enumerate(TOKEN_FAMILIES)
                                 for x in (F.lit(fam), F.lit(i))])
    merged = token_long_form(lists, keys=()).groupBy(
        "family", F.lower("token").alias("folded")).agg(F.min("token").alias("token"))
    return merged.select(
        "family", "token",
        F.concat_ws("_", "family", "token").alias("column_name"),
        family_rank[F.col("family")].alias("family_rank"))


def whole_cost() -> Column:
    """Card cost without its fraction; null if infinite."""
    return F.col("cmc").try_cast("bigint")


def trait_values(numbers: Mapping[str, Column], families: Sequence[str]) -> Column:
    """Array of struct(trait, value) for one row of :func:`prepare_rows`.

    Holds each non-null whole number as text and each different token in lower case.
    """
    none = F.array().cast("array<string>")
    values = {name: F.when(number.isNotNull(), F.array(number.cast("string"))).otherwise(none) for name, number in numbers.items()}
    values |= {fam: F.array_distinct(F.transform(f"_list_{fam}", lambda t: F.lower(t))) for fam in families}
    labelled = lambda name: lambda value: F.struct(F.lit(name).alias("trait"), value.alias("value"))
    return F.flatten(F.array(*[F.transform(found, labelled(name)) for name, found in values.items()]))


def name_tokens(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """``counts`` per trait and value, with each token spelt as in the vocabulary of ``rows``."""
    names = fit_vocabulary_frame(rows).select(F.col("family").alias("trait"), F.lower("token").alias("value"), "token")
    return counts.join(names, ["trait", "value"], "left").withColumn("value", F.coalesce("token", "value")).select(counts.columns)


@dataclass
class TokenVocabulary:
    """Fitted multi-hot vocabulary: ordered (family, token) pairs."""

    entries: list[tuple[str, str]] = field(default_factory=list)

    @property
    def column_names(self) -> list[str]:
        return [f"{fam}_{tok}" for fam, tok in self.entries]

    def family_columns(self, family: str) -> list[str]:
        return [f"{fam}_{tok}" for fam, tok in self.entries if fam == family]

    @classmethod
    def fit(cls, rows: DataFrame, max_tokens: int = MAX_TOKENS) -> "TokenVocabulary":
        """Fit on rows from :func:`prepare_rows`.

        Raises ``ValueError`` if the vocabulary exceeds ``max_tokens`` or two
        columns would share a name (Spark resolves names ignoring case).
        """
        frame = fit_vocabulary_frame(rows)
        # orderBy + limit plans as one distributed top-k job, bounded by
        # max_tokens + 1 rows however large the input.
        collected = frame.select("family", "token", "family_rank") \
            .orderBy("family_rank", "token").limit(max_tokens + 1).collect()
        if len(collected) > max_tokens:
            raise ValueError(f"token vocabulary exceeds {max_tokens} entries")
        order = {fam: i for i, (fam, _) in enumerate(TOKEN_FAMILIES)}
        entries = sorted(((r["family"], r["token"]) for r in collected),
                         key=lambda e: (order[e[0]], _codepoints(e[1])))
        vocab = cls(entries)
        vocab.check_names()
        return vocab

    def check_names(self, reserved: Sequence[str] = BASE_COLUMNS) -> None:
        seen: dict[str, str] = {c.lower(): c for c in reserved}
        for name in self.column_names:
            key = name.lower()
            if key in seen:
                raise ValueError(
                    f"token columns {seen[key]!r} and {name!r} would share a name")
            seen[key] = name

    def indicator_columns(self) -> list:
        """0/1 columns; expects ``_lc_<family>`` lower-cased lists in scope."""
        return [F.array_contains(F.col(f"_lc_{fam}"), F.lit(tok.lower()))
                .cast("int").alias(f"{fam}_{tok}") for fam, tok in self.entries]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("family", T.StringType(), False),
            T.StructField("token", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("position", T.IntegerType(), False)])
        rows = [(fam, tok, f"{fam}_{tok}", i + 1)
                for i, (fam, tok) in enumerate(self.entries)]
        return spark.createDataFrame(rows, schema)

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the vocabulary as a one-file JSON table next to a model."""
        self.to_frame(spark).coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenVocabulary":
        rows = spark.read.json(path).orderBy("position").collect()
        return cls([(r["family"], r["token"]) for r in rows])

    def to_json(self) -> str:
        return json.dumps(self.entries)


def encode(rows: DataFrame, vocab: TokenVocabulary) -> DataFrame:
    """Feature table: base columns then one 0/1 column per vocabulary token.

    Tokens a row holds but the vocabulary lacks are ignored; case variants
    of a token set the same column.
    """
    lowered = rows.select(
        *BASE_COLUMNS,
        *[F.transform(f"_list_{fam}", lambda x: F.lower(x)).alias(f"_lc_{fam}")
          for fam, _ in TOKEN_FAMILIES])
    return lowered.select(*BASE_COLUMNS, *vocab.indicator_columns())


def prepare_features(meta: DataFrame, vocab: TokenVocabulary | None = None
                     ) -> tuple[DataFrame, TokenVocabulary]:
    """Filter, derive and encode the metadata; fits the vocabulary if absent."""
    rows = prepare_rows(meta)
    if vocab is None:
        vocab = TokenVocabulary.fit(rows)
    return encode(rows, vocab), vocab


def _codepoints(text: str) -> tuple[int, ...]:
    return tuple(ord(ch) for ch in text)
