"""Enrich cases with a label and a category group for the comment report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName, normalize_text
from casetally.operators.classify import BLANK_LABEL, OTHER_LABEL, classify
from casetally.operators.columns import rename_conflicting_columns
from casetally.operators.joins import first_per_key, lookup
from casetally.settings import SIMILARITY_THRESHOLD, STANDARD_TAGS

LABELS = (*STANDARD_TAGS, BLANK_LABEL, OTHER_LABEL)
LABEL_COLUMNS = {label: label.lstrip("#").lower().replace(" ", "_") for label in LABELS}
UNMAPPED_GROUP = "Unmapped"


def with_classification(
    df: DataFrame,
    text_col: ColumnOrName = "advisor_comments",
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Add a ``_verdict`` struct with the comment's ``label``, ``rule_name`` and ``score``."""
    return classify(df, text_col, STANDARD_TAGS, threshold, "_verdict")


def with_label(df: DataFrame, text_col: ColumnOrName = "advisor_comments") -> DataFrame:
    """Add ``label``: a standard tag, ``Blanks`` or ``Other comments``."""
    classified = with_classification(rename_conflicting_columns(df, "label"), text_col)
    return classified.withColumn("label", F.col("_verdict.label")).drop("_verdict")


def filter_unclassified(cases: DataFrame) -> DataFrame:
    """Return cases with a non-blank comment that matches no classification rule."""
    return with_label(cases).filter(F.col("label") == OTHER_LABEL).drop("label")


def build_taxonomy(category_groups: DataFrame) -> DataFrame:
    """Deduplicate entries by normalized category (``member``), keeping the highest ``entry_no``."""
    normalized = category_groups.withColumn("member", normalize_text("category"))
    return first_per_key(normalized, ["member"], -F.col("entry_no"))


def with_category_group(enriched: DataFrame, category_groups: DataFrame) -> DataFrame:
    """Add ``category_group``, the parent of the enriched category, or ``Unmapped``."""
    groups = build_taxonomy(category_groups).selectExpr(
        "member", "group_name AS _parent"
    )
    enriched = rename_conflicting_columns(enriched, "category_group")
    joined = lookup(
        enriched,
        groups.filter("member <> ''"),
        {"member": normalize_text("enriched_category")},
    )
    group = F.coalesce("_parent", F.lit(UNMAPPED_GROUP))
    return joined.withColumn("category_group", group).drop("_parent")
