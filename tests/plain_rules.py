"""Plain-Python statements of the text rules, used as brute-force references in tests."""

from __future__ import annotations

import gzip
import re

import duckdb

TOKEN = re.compile(r"[^ \t\n\r\f]+")
NON_WORD = re.compile(r"[^a-z0-9_]+")
LINE_END = re.compile(r"\r\n|\r|\n")


def whitespace_tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text) if text is not None else []


def normalize(line: str) -> str:
    return NON_WORD.sub(" ", line.lower().replace("'", "")).strip(" ")


def normalized_tokens(line: str) -> list[str]:
    return normalize(line).split(" ")


def hidden(path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in path.split("/"))


def decoded(path: str, body: bytes) -> str:
    data = gzip.decompress(body) if path.endswith(".gz") else body
    text = data.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


def lines_of(text: str) -> list[str]:
    if text == "":
        return []
    parts = LINE_END.split(text)
    return parts[:-1] if text.endswith(("\n", "\r")) else parts


def read_rows(data_dir: str, table: str, columns: str = "*") -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT {columns} FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()


def readable_files(data_dir: str) -> list[tuple]:
    """(file_id, source_id, path, landed_at, text) of every readable landed file."""
    rows = read_rows(data_dir, "text_files", "file_id, source_id, path, landed_at, body")
    return [(fid, sid, p, ts, decoded(p, bytes(b))) for fid, sid, p, ts, b in rows if not hidden(p)]
