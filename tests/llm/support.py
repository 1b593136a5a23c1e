"""Edge-case texts and helpers for the text operator tests."""

import hashlib
import os
import re

import duckdb
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "﻿École é ΟΔΟΣ İx ß 　 日本語 😀️ \x00\x1c\x85 ",
    "a  b   c\n\n d it's I'LL 12,5. x\n",
]
PLAIN_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_plain_words(text):
    return PLAIN_WORD.findall((text or "").encode().lower().decode())


def connect_texts(tables_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def load_reference_tokenizer(filename):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
