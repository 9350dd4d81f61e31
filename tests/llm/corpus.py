"""Synthetic text and small datasets for the tests."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lexmill.llm.tables import SCHEMAS
from lexmill.sources.tables import table_path
from tests.rows import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba co den fi gur hal ké lo mi nor pa qui ros tu vel zü".split()
_STOP_WORDS = "the of and to in is that with".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences in which about a third of the words are English stop words."""
    rng = Random(seed)
    tokens = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        f"{token}." if i % 12 == 11 else token for i, token in enumerate(tokens)
    )


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or a keyword list, depending on the seed."""
    tokens = make_prose(seed, n_words).split()
    if seed % 3 == 0:
        return " ".join(f"{token.upper()}!!" for token in tokens)
    return "### ".join(tokens) if seed % 3 == 1 else " | ".join(tokens)


def words(text: str | None, lowercase: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lowercase else text
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_corpus(data_dir: Path, **tables: list) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def uses_python_workers(df) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
