"""Allow or block URLs using wildcard rules.

All rules compile into one Shift-And automaton, with its states packed into a few machine words.
One shift, two masks and an OR per byte advance every rule at once for a whole batch of URLs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.llm.batches import map_texts

VERDICTS = ("allow", "block")

# The masks take 64 bytes per rule byte and are serialized with every task.
MAX_RULE_BYTES = 2**20
STATE_WORDS_PER_BATCH = 2**18

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


class UrlRule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, matching ``path`` as a prefix.

    In both fields, ``?`` matches one character and ``*`` any sequence, excluding slashes. In a
    path, ``**`` matches any sequence, including slashes.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        host = self.host.translate(str.maketrans(_UPPER, _LOWER))
        return f"*.{host}/{self.path}**"


class GlobAutomaton:
    """Matches full strings against many globs at once.

    Each glob has a start bit and one bit per byte to match. ``advance[byte]`` masks the states that
    can be entered on that byte, and ``stay[byte]`` those with a wildcard self-loop on it.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        n_words = sum(len(glob.encode()) + 1 for glob in globs) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._start = np.zeros((1, n_words), np.uint64)
        last_bits = [-1]
        for glob in globs:
            last_bits.append(self._add(glob, last_bits[-1] + 1))
        self._accepting = np.array(last_bits[1:], np.uint64)

    def _add(self, glob: str, bit: int) -> int:
        _set_bit(self._start, 0, bit)
        for token in re.findall(rb"\*+|.", glob.encode(), re.DOTALL):
            if token.startswith(b"*"):
                _set_bit(self._stay, _NOT_SLASH if token == b"*" else _BYTES, bit)
                continue
            bit += 1
            if token == b"?":
                _set_bit(self._advance, _NOT_SLASH & ~_IS_CONTINUATION_BYTE, bit)
                _set_bit(self._stay, _IS_CONTINUATION_BYTE, bit)
            else:
                _set_bit(self._advance, token[0], bit)
        return bit

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none match."""
        encoded = [text.encode() for text in texts]
        longest_first = np.argsort([-len(text) for text in encoded])
        glob_indices = np.empty(len(texts), int)
        batch_size = max(STATE_WORDS_PER_BATCH // self._start.size, 1)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            states = self._run([encoded[row] for row in rows])
            matches = (
                states[:, self._accepting // 64] >> self._accepting % 64
            ) & 1 == 1
            glob_indices[rows] = np.column_stack(
                [matches, np.ones(len(rows), bool)]
            ).argmax(axis=1)
        return glob_indices

    def _run(self, texts_longest_first: list[bytes]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts_longest_first])
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts_longest_first), np.uint8)
        states = np.repeat(self._start, len(lengths), axis=0)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, n_active in enumerate(active_counts):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._advance[byte] | state & self._stay[byte]
        return states


def _set_bit(masks: np.ndarray, rows: np.ndarray | int, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` to each row.

    Ties on length go to block rules, then to the first rule by name. If no rule matches, ``rule``
    is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host
    and path. Duplicate rows are preserved, and existing columns with the same names are
    overwritten. Does not shuffle.
    """
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    if not {default, *(rule.verdict for rule in ranked)} <= {*VERDICTS}:
        raise ConfigurationError(f"A verdict must be one of {VERDICTS}.")
    if sum(len(rule.glob.encode()) for rule in ranked) > MAX_RULE_BYTES:
        raise ConfigurationError(
            f"The rules are longer than {MAX_RULE_BYTES} bytes in all."
        )
    automaton = GlobAutomaton([rule.glob for rule in ranked])
    outcomes = [*((rule.name, rule.verdict) for rule in ranked), (None, default)]

    def match_rules(urls: list[str]) -> list[tuple]:
        return [outcomes[index] for index in automaton.first_match(urls)]

    host, path = url_host(url), url_path(url)
    # The leading dot lets the subdomain glob match the bare host, and the slash terminates the
    # host even when the path is empty.
    canonical = F.concat(F.lit("."), host, F.lit("/"), path)
    outcome = map_texts(
        canonical, lambda: match_rules, "struct<rule: string, verdict: string>"
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )
