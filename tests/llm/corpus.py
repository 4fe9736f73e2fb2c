"""Helpers for building test documents. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from tallyrail.llm.tables import SCHEMAS

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """key found cut result score rule verdict host path tree copies class group size
    n_words removed lang_pred piece_ids lossless fingerprint task label weight document""".split()

_SYLLABLES = {
    "xa": "ba ko lu mi ne ta so ri".split(),
    "xb": "sch ü eng tz pf ach ö keit".split(),
    "xc": "да ны ко ру ще вил мо ти".split(),
}


def generate_text(seed, num_words, language="xa"):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{seed} {language}")
    syllables = _SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 18 + [". ", ".\n"]) for word in words
    ).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def table(spark, name, rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def edge_case_rows():
    """Return edge cases: null IDs and texts, empty and very long texts, duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "12 34 !?"),
        (5, generate_text(5, 60_000)),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (6, generate_text(7, 40)),
        (None, generate_text(6, 40)),
        (None, None),
        (-8, "x" * 3_000 + " ▁ 😀\u00a0é\x00"),
    ]
