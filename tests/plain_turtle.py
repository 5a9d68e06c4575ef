"""A recursive descent Turtle parser, used as a reference for testing the distributed reader."""

from __future__ import annotations

import re
from collections import deque
from itertools import count
from urllib.parse import urljoin

from tests.support import iri

_CHARS = r"[\w\-\u00B7\u0300-\u036F]"
_ESCAPED = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_LOCAL = (
    rf"(?:[\w:]|{_ESCAPED})(?:(?:{_CHARS}|[.:]|{_ESCAPED})*(?:{_CHARS}|:|{_ESCAPED}))?"
)
_TOKEN_PATTERNS = {
    "skip": r"[ \t\r\n]+|#[^\r\n]*",
    "long": "|".join(rf"{q * 3}(?:\\.|(?!{q * 3})[^\\])*+{q * 3}" for q in "\"'"),
    "unclosed": "(?:\"\"\"|''').*",
    "short": "|".join(rf"{q}(?:\\[^\n]|[^{q}\\\n])*+{q}" for q in "\"'"),
    "iri": r"<[^>\n]*>",
    "cut": "[\"'<][^\n]*",
    "blank": rf"_:\w(?:(?:{_CHARS}|\.)*{_CHARS})?",
    "name": rf"(?:[^\W\d_](?:(?:{_CHARS}|\.)*{_CHARS})?)?:(?:{_LOCAL})?",
    "double": r"[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)[eE][+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]*\.[0-9]+",
    "integer": "[+-]?[0-9]+",
    "boolean": "true|false",
    "tag": "@[A-Za-z]+(?:-[A-Za-z0-9]+)*",
    "mark": r"\^\^|(?i:PREFIX|BASE)|.",
}
_TOKEN = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _TOKEN_PATTERNS.items()),
    re.DOTALL,
)
_LETTER_ESCAPES = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\"))


class Document:
    """A parsed Turtle file, with its ``triples`` and malformed statement count (``n_broken``)."""

    def __init__(self, path: str, text: str):
        self.triples, self.n_broken = [], 0
        self._bound = {"base": f"file://{path}"}
        self._nodes = count()
        raw_tokens = [
            (match.lastgroup, match[0]) for match in _TOKEN.finditer(text + "\n")
        ]
        tokens = [token for token in raw_tokens if token[0] != "skip"]
        pos = 0
        while pos < len(tokens):
            start = pos
            pos = pos + self._statement_length(tokens, pos)
            self._tokens = deque([*tokens[start:pos], ("end", "")])
            self._stated = []
            try:
                self._statement()
                self.triples += self._stated
            except (ValueError, LookupError):
                self.n_broken += 1

    @staticmethod
    def _statement_length(tokens: list, pos: int) -> int:
        for length, pattern in ((3, "(?i:PREFIX) [^:\"'<_]*: "), (2, "(?i:BASE) ")):
            lookahead = " ".join(text for _, text in tokens[pos : pos + length])
            if re.fullmatch(
                pattern + r"""<(?:[^\x00-\x20<>"{}|^`\\]|\\u\w{4})*>""", lookahead
            ):
                return length
        terminators = (end for end in range(pos, len(tokens)) if tokens[end][1] == ".")
        return next(terminators, len(tokens) - 1) + 1 - pos

    def _takes(self, text: str) -> bool:
        return self._tokens[0][1] == text and bool(self._tokens.popleft())

    def _expect(self, text: str) -> None:
        if not self._takes(text):
            raise ValueError(text)

    def _statement(self) -> None:
        token = self._tokens[0][1]
        if token in ("@prefix", "@base") or token.upper() in ("PREFIX", "BASE"):
            self._tokens.popleft()
            name = (
                "base" if token.lower().endswith("base") else self._tokens.popleft()[1]
            )
            if self._tokens[0][0] != "iri" or not re.fullmatch("base|[^:]*:", name):
                raise ValueError(token)
            namespace = self._iri()
            self._expect("." if token[0] == "@" else "")
            self._bound[name] = namespace
            return
        is_bnode_property_list = token == "[" and self._tokens[1][1] != "]"
        subject, kind, *_ = self._object()
        if kind == "literal":
            raise ValueError(subject)
        if not (is_bnode_property_list and self._takes(".")):
            self._properties(subject)
            self._expect(".")

    def _properties(self, subject: str) -> None:
        while True:
            predicate = iri("rdf:type") if self._takes("a") else self._iri()
            self._stated.append((subject, predicate, *self._object()))
            while self._takes(","):
                self._stated.append((subject, predicate, *self._object()))
            if not self._takes(";"):
                return
            while self._takes(";"):
                pass
            if self._tokens[0][1] in (".", "]"):
                return

    def _object(self) -> tuple:
        kind, text = self._tokens[0]
        if kind in ("iri", "name"):
            return self._iri(), "iri", None, None
        self._tokens.popleft()
        if kind in ("double", "decimal", "integer", "boolean"):
            return text, "literal", iri(f"xsd:{kind}"), None
        if kind == "long" or (kind == "short" and "\r" not in text):
            value = _unescape(text[3:-3] if kind == "long" else text[1:-1])
            if self._tokens[0][0] == "tag":
                return value, "literal", None, self._tokens.popleft()[1][1:]
            return value, "literal", self._iri() if self._takes("^^") else None, None
        if text == "(":
            return self._collection()
        if text == "[":
            text = f"_:new {next(self._nodes)}"
            if not self._takes("]"):
                self._properties(text)
                self._expect("]")
        elif kind != "blank":
            raise ValueError(text)
        return text, "bnode", None, None

    def _collection(self) -> tuple:
        elements = []
        rest = (iri("rdf:nil"), "iri", None, None)
        while not self._takes(")"):
            elements.append(self._object())
        for element in reversed(elements):
            node = f"_:new {next(self._nodes)}"
            self._stated += [
                (node, iri("rdf:first"), *element),
                (node, iri("rdf:rest"), *rest),
            ]
            rest = node, "bnode", None, None
        return rest

    def _iri(self) -> str:
        kind, text = self._tokens.popleft()
        if kind == "name":
            prefix, _, local_name = text.partition(":")
            return self._bound[f"{prefix}:"] + local_name.replace("\\", "")
        if kind != "iri" or re.search(r"""[\x00-\x20<"{}|^`]|\\[^uU]""", text[1:]):
            raise ValueError(text)
        iri_ref = _unescape(text[1:-1])
        if re.match("[A-Za-z][A-Za-z0-9+.-]*:", iri_ref):
            return iri_ref
        relative_ref, separator, fragment = iri_ref.partition("#")
        return (
            urljoin(self._bound["base"].partition("#")[0], relative_ref)
            + separator
            + fragment
        )


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        if len(match[1]) < 2:
            return _LETTER_ESCAPES[match[1]]
        return bytes.fromhex(match[1][1:].zfill(8)).decode("utf-32-be")

    return re.sub(r"(?s)\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.?)", decode, text)
