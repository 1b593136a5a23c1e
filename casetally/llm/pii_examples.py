"""Generate labelled sentences for training the PII detector when no labelled data is available.

All values are synthetic: Spark fills the templates below with digits and letters chosen by hash.
In a template, ``#`` is a digit, ``^`` a digit from 2 to 9, ``~`` a letter, ``*`` a hexadecimal
digit, and a trailing ``!`` the Luhn check digit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm.pii_candidates import extract_digits, luhn_remainder
from casetally.operators.columns import let

# Formats that are recognisable as PII without a context cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~~~.org|~~~~## at ~~~~~ dot net"
        "|~~~~~~ @ ~~~~.com|~~~~{at}~~~~~{dot}de|~~~ at ~~~~ dot ~~~~~~ dot edu"
    ),
    "ip": (
        "2001:db8:****:****::***|fe80::****:****|2***:***:****:****:****:****:****:****"
        "|2001:db8::*|1##[.]##[.]1##[.]#|^#.1##.##.1##|1##.#.#.##"
    ),
    "card": (
        "37############!|34## ###### ####!|4###.####.####.###!|4##############!"
        "|5###-####-####-###!|36##-######-###!|5##############!"
    ),
    "phone": (
        "(^##) ^##-####|^##-^##-####|^##.^##.####|+1 (^##) ^##-####|+1-^##-^##-####"
        "|0^ ## ## ## ##|0^# #### ####|(0^#) #### ####|^## ^## ####|0^.##.##.##.##"
    ),
}
# Formats that count as PII only when preceded by a cue.
_AMBIGUOUS_TEMPLATES = {
    "email": "~~~~~ at ~~~~~~.com|~~~.~~~ at ~~~~.org",
    "phone": "^#########|0^#########|^##-####|0^## #######|0^#/#######|^## ### ###",
}
_NEGATIVE_TEMPLATES = (
    "20##-0^-1#|1#.0^.20##|0^/1#/19##|19##-20##|1#:##:##|^#-^#|^## ###|^#.###.###|^###.##"
    "|978##########|1############|###############|^### #### #### ####|^##.9##.##.4##|## ## ##"
    "|~~~~ at ~~~~~.~~~~|~~~~~~ at ~~~~.~~~|**:**:**:**:**:**|***::|::|20##-0^-1# 1#|#####-####"
)
# Formats that look like PII but are not when preceded by one of the negative prefixes.
_HARD_NEGATIVE_TEMPLATES = "^##-^##-####|^#########|#.#.#.##|^#.#.##.#"
_NEGATIVE_PREFIXES = (
    "order no. |invoice |serial number |version |ticket #|tracking id: |build |SKU-"
)
_CUES = {
    "email": "email: |write to |contact |mail me, ",
    "ip": "IP |from host |server at |last login ",
    "card": "card |Visa: |payment by |Karte ",
    "phone": "phone: |call |Tel. |my mobile is |fax |reach me on ",
}
_PREFIXES = "|and then |it was |see |des über |que la |(|\n|noted: "
_SUFFIXES = "|.| and so on|, which is all|)|\n| und der| for now"
_UNITS = " USD| km|%| people|,00| bytes"


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 8_000) -> DataFrame:
    """Generate deterministic rows of ``text`` and ground-truth ``spans`` (at most one per row)."""
    specs = [
        *(
            (kind, templates, _PREFIXES, _SUFFIXES)
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
        ),
        *(
            (kind, templates, _CUES[kind], _SUFFIXES)
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
        ),
        *(
            (kind, templates, _CUES[kind], _SUFFIXES)
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
        ),
        *(
            ("", templates, _PREFIXES, _SUFFIXES)
            for templates in _AMBIGUOUS_TEMPLATES.values()
        ),
        *[("", _NEGATIVE_TEMPLATES, _PREFIXES, _SUFFIXES)] * 4,
        (
            "",
            _NEGATIVE_TEMPLATES,
            "|".join([_NEGATIVE_PREFIXES, *_CUES.values()]),
            _SUFFIXES,
        ),
        ("", _NEGATIVE_TEMPLATES, _PREFIXES, _UNITS),
        ("", _HARD_NEGATIVE_TEMPLATES, _NEGATIVE_PREFIXES, _SUFFIXES),
    ]
    spec = F.array(*(F.lit(list(spec)) for spec in specs))[F.col("id") % len(specs)]
    df = spark.range(n_rows).withColumn("recipe", spec)
    template, prefix, suffix = (
        _pick_by_hash(F.split(df.recipe[i], r"\|"), F.lit(-i)) for i in (1, 2, 3)
    )
    parts_df = df.select(df.recipe[0], prefix, _fill_template(template), suffix).toDF(
        "kind", "lead", "v", "tail"
    )
    span_sql = "struct(kind, length(lead) AS start, length(lead || v) AS end)"
    return parts_df.selectExpr(
        "lead || v || tail AS text",
        f"IF(kind = '', array(), array({span_sql})) AS spans",
    )


def _pick_by_hash(options: Column, salt: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", salt), F.size(options))]


def _fill_template(template: Column) -> Column:
    alphabets = {
        "#": "0123456789",
        "^": "23456789",
        "~": "aeilmnorstu",
        "*": "0123456789abcdef",
    }

    def fill_placeholder(symbol: Column, i: Column) -> Column:
        replacements = (
            F.when(symbol == k, _pick_by_hash(F.split(F.lit(v), ""), i))
            for k, v in alphabets.items()
        )
        return F.coalesce(*replacements, symbol)

    def with_check_digit(value: Column) -> Column:
        digit = (10 - luhn_remainder(F.concat(extract_digits(value), F.lit("0")))) % 10
        return F.replace(value, F.lit("!"), digit.cast("string"))

    return let(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        with_check_digit,
    )
