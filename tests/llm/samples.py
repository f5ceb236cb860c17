"""Synthetic test data and reference implementations for several operators."""

import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import tokenizers

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12345 !!!",
    "one",
    "Two words  ",
    "it's IT'S don't\n\n\nNew  line \u00a0x\u2003 y\x00z\x1c",
    "İstanbul ΟΔΟΣ Straße e\u0301 ǅ ½ 日本語のテキスト 🙂👍🏽",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|>",
    "x" * 30_001,
    "the long text, " * 20_000,
]


def vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(vocabulary_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
