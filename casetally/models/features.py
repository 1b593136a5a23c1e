"""Extract tokens from text and attributes, and hash them into fixed-size feature vectors."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName, normalize_text


def words(text: ColumnOrName) -> Column:
    """Extract lowercase alphabetic tokens. Numbers are mostly ids, which carry no signal."""
    return _extract_tokens(text, r"(\p{L}++)")


def word_pairs(text: ColumnOrName) -> Column:
    """Extract bigrams of words separated by a single space."""
    return _extract_tokens(text, r"(?<!\p{L})(?=(\p{L}++ \p{L}++))")


def word_parts(text: ColumnOrName) -> Column:
    """Extract character trigrams from each word, for robustness to typos."""
    return _extract_tokens(text, r"(?=(\p{L}{3}))")


def attribute_tokens(*columns: str) -> Column:
    """Build a token such as ``site=north`` for each column. Null is treated as a regular value."""
    return F.array(
        *(F.concat_ws("", F.lit(f"{name}="), normalize_text(name)) for name in columns)
    )


def with_features(df: DataFrame, tokens: Column, num_features: int) -> DataFrame:
    """Add a ``features`` vector. Feature hashing keeps the model size independent of the data."""
    hasher = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def _extract_tokens(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern))
