"""The RDF line parse against a hand-written Python scanner of the same rules."""

import hashlib
import os
import re

import pytest

from brickyard.sources import rdf, tables

BASE = "http://data.example.org/"
ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
LANG = re.compile(r"[a-zA-Z]+(?:-[a-zA-Z0-9]+)*")
LABEL_CHAR = re.compile(r"[\w.\-]")


class Reject(Exception):
    pass


def scan_term(text, i, file_key, allow):
    if text.startswith("<", i):
        j = text.find(">", i + 1)
        if j < 0:
            raise Reject
        inner = text[i + 1:j]
        if any(c in inner for c in ' <"'):
            raise Reject
        return ("iri", f"<{inner}>" if ":" in inner else f"<{BASE}{inner}>"), j + 1
    if text.startswith("_:", i) and "blank" in allow:
        j = i + 2
        while j < len(text) and LABEL_CHAR.match(text[j]):
            j += 1
        label = text[i + 2:j].rstrip(".")
        if not label or not (label[0].isalnum() or label[0] == "_"):
            raise Reject
        return ("blank", f"_:{file_key}#{label}"), i + 2 + len(label)
    if text.startswith('"', i) and "literal" in allow:
        j, out = i + 1, []
        while True:
            if j >= len(text):
                raise Reject
            c = text[j]
            if c == '"':
                break
            if c == "\\":
                n = text[j + 1:j + 2]
                if n in ESCAPES:
                    out.append(ESCAPES[n])
                    j += 2
                elif n in ("u", "U"):
                    width = 4 if n == "u" else 8
                    digits = text[j + 2:j + 2 + width]
                    if len(digits) != width or not re.fullmatch(r"[0-9A-Fa-f]+", digits):
                        raise Reject
                    out.append(chr(int(digits, 16)))
                    j += 2 + width
                else:
                    raise Reject
            else:
                out.append(c)
                j += 1
        lex = "".join(out).replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("\r", "\\r")
        j += 1
        suffix = ""
        if text.startswith("@", j):
            m = LANG.match(text, j + 1)
            if not m:
                raise Reject
            suffix, j = "@" + m.group(0).lower(), m.end()
        elif text.startswith("^^", j):
            (kind, dt), j = scan_term(text, j + 2, file_key, {"iri"})
            suffix = "^^" + dt
        return ("literal", f'"{lex}"{suffix}'), j
    raise Reject


def parse(line, source):
    text = line.strip(" \t\r")
    if not text or text.startswith("#"):
        return None
    key = hashlib.md5(source.encode()).hexdigest()
    quads = bool(re.search(r"\.nq(\.gz)?$", source.lower()))
    try:
        terms, i = [], 0
        for allow in ({"iri", "blank"}, {"iri"}, {"iri", "blank", "literal"}):
            if terms:
                if i >= len(text) or text[i] not in " \t":
                    raise Reject
                while text[i] in " \t":
                    i += 1
            (kind, term), i = scan_term(text, i, key, allow)
            terms.append(term)
        rest = text[i:]
        g = None
        m = re.fullmatch(r"[ \t]+(<[^ <>\"]*>)[ \t]*\.", rest)
        if m:
            inner = m.group(1)[1:-1]
            g = f"<{inner}>" if ":" in inner else f"<{BASE}{inner}>"
            if not quads:
                return "reject"
        elif not re.fullmatch(r"[ \t]*\.", rest):
            raise Reject
        return (*terms, g)
    except (Reject, IndexError):
        return "reject"


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_parse_matches_python(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {which} tables")
    lines = tables.rdf_lines(spark, data_dir)
    want = {}
    for r in lines.collect():
        res = parse(r.line, r.source_uri)
        if res is not None:
            want[r.line_id] = res
    got = {}
    for r in rdf.parse_lines(lines).collect():
        got[r.line_id] = "reject" if r.reject is not None else (r.s, r.p, r.o, r.g)
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in got if got[k] != want[k]]
    assert not diff, diff[:5]
