"""URL allowlist and blocklist filtering whose cost barely grows with the number of rules.

Each rule is indexed by one *token*, an alphanumeric run that every matching URL must contain.
The token with the lowest URL frequency is used. A URL's tokens look up a small set of candidate
rules, and only their regular expressions are evaluated. Patterns use Adblock-style syntax::

    *     any characters          ||  at the start: the start of the host or of one of its labels
    ^     a token boundary        |   at the start or the end: a start or end anchor

They are matched against host, path and query. The host is what follows the first ``://`` up to a
``/``, ``?`` or ``#``, with A-Z lower-cased; the path runs from there up to a ``?`` or ``#``.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    split,
    translate,
)

from sensorlake.llm.arrays import parent_indices, ranges, find_runs, count_by_key
from sensorlake.llm.frames import with_text_results
from sensorlake.llm.words import NOT_ALPHANUMERIC, word_hashes
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.sources.tables import local_table

ALLOW, BLOCK = "allow", "block"

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TOKEN = re.compile(f"[^{_SEPARATORS}]+")
_PATTERN = re.compile(r"(\|{0,2})(.*?)(\|?)", re.DOTALL)
_START_ANCHORS = {"": "", "|": "^", "||": r"^(?:[^/?]*\.)?"}
_WILDCARDS = {"*": ".*", "^": f"(?:^|$|[{_SEPARATORS}])"}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """A URL rule. Precedence: highest ``priority``, then longest pattern, then allow over block."""

    pattern: str
    verdict: str = BLOCK
    name: str | None = None
    priority: int = 0
    host_only: bool = False
    match_case: bool = False

    @classmethod
    def for_site(
        cls, verdict: str, host: str, path: str = "/", priority: int = 1
    ) -> Rule:
        """Create a rule that matches the ``path`` prefix on a host and all its subdomains."""
        site = host.translate(_LOWER) + path
        if not path.startswith("/") or set(site) & set("*^|?#"):
            raise ValueError(f"{site} is not a plain host and path.")
        return cls(f"||{site}", verdict, site, priority, match_case=True)

    def regex(self) -> str:
        pattern = self.pattern if self.match_case else self.pattern.translate(_LOWER)
        start, body, end = _PATTERN.fullmatch(pattern).groups()
        body_regex = "".join(
            _WILDCARDS.get(char) or rf"\x{{{ord(char):x}}}" for char in body
        )
        return f"(?s){_START_ANCHORS[start]}{body_regex}{'$' if end else ''}"

    def tokens(self) -> set[str]:
        """Return the pattern's complete tokens, skipping possibly partial ones next to wildcards."""
        start, body, end = _PATTERN.fullmatch(self.pattern.translate(_LOWER)).groups()
        padded = f"{start or '*'}{body}{end or '*'}"
        matches = _TOKEN.finditer(padded)
        return {m[0] for m in matches if "*" not in padded[m.start() - 1 : m.end() + 1]}


def url_host(url: Column) -> Column:
    """Extract the host, or an empty string if the URL is null or has no ``://``."""
    return _lower(_extract(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, or an empty string if the URL is null or has no ``://``."""
    return _extract(url, r"://[^/?#]*([^?#]*)")


@dataclass(frozen=True)
class UrlFilter:
    """A filter holding ``rules`` in precedence order and each rule's index token, if any."""

    rules: tuple[Rule, ...]
    filed_under: tuple[str | None, ...]

    @classmethod
    def fit(
        cls, rules: Iterable[Rule], pages: DataFrame, *, url_column: str = "url"
    ) -> UrlFilter:
        """Index the rules using the number of URLs in ``pages`` that contain each token.

        The counts only affect performance, so a filter fitted to one crawl is valid for any other.
        """
        rules = list(rules)
        tokens = {token for rule in rules for token in rule.tokens()}
        tokens_df = local_table(pages.sparkSession, zip(tokens), "token string")
        tokens_df = broadcast_if_small(
            tokens_df, sum(len(token) + 64 for token in tokens)
        )
        url_tokens = array_distinct(
            split(_lower(_address(col(url_column))), f"[{_SEPARATORS}]+")
        )
        matched = pages.select(explode(url_tokens).alias("token")).join(
            tokens_df, "token", "semi"
        )
        return cls.of(rules, dict(matched.groupBy("token").count().collect()))

    @classmethod
    def of(cls, rules: Iterable[Rule], url_counts: Mapping[str, int]) -> UrlFilter:
        """Index each rule by its rarest token: fewest URLs, then fewest rules, then longest."""
        rules = sorted(
            rules, key=lambda rule: (-rule.priority, -len(rule.pattern), rule.verdict)
        )
        rule_counts = Counter(token for rule in rules for token in rule.tokens())

        def frequency_key(token: str) -> tuple:
            return url_counts.get(token, 0), rule_counts[token], -len(token), token

        index_tokens = (
            min(rule.tokens(), key=frequency_key, default=None) for rule in rules
        )
        return cls(tuple(rules), tuple(index_tokens))

    def judge(
        self, pages: DataFrame, *, default: str = ALLOW, url_column: str = "url"
    ) -> DataFrame:
        """Add ``rule`` and ``verdict`` columns to ``pages``, replacing any with those names.

        ``rule`` is the name (or pattern, if unnamed) of the highest-precedence matching rule. If no
        rule matches, it is null and the verdict is ``default``. A URL that is null or has no
        ``://`` is treated as empty.
        """
        names = pa.array(
            [*(rule.name or rule.pattern for rule in self.rules), None], pa.string()
        )
        verdicts = pa.array([*(rule.verdict for rule in self.rules), default])
        rules = self.rules
        index = RuleIndex(self.filed_under)

        def apply_rules(addresses: pa.Array) -> dict:
            best_match = np.full(len(addresses), len(rules))
            for rule_idx, rows in index.candidates(addresses):
                rows = rows[best_match[rows] == len(rules)]
                best_match[
                    rows[_matches_rule(rules[rule_idx], addresses.take(rows))]
                ] = rule_idx
            return {
                "rule": names.take(best_match),
                "verdict": verdicts.take(best_match),
            }

        address = _address(col(url_column))
        return with_text_results(
            pages, address, apply_rules, "rule string, verdict string"
        )


class RuleIndex:
    """Inverted index from token hash to rule indices. Rules without a token may match any URL."""

    def __init__(self, index_tokens: Iterable[str | None]) -> None:
        hashes, has_token = word_hashes(
            pa.array(index_tokens, pa.string()), NOT_ALPHANUMERIC
        )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.filed = np.flatnonzero(has_token)[order]
        self.unfiled = np.flatnonzero(has_token == 0).tolist()

    def candidates(self, addresses: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate rule's index, in ascending order, with the rows it may match."""
        token_hashes, n_tokens = word_hashes(addresses, NOT_ALPHANUMERIC)
        first_match = np.searchsorted(self.hashes, token_hashes)
        n_rules = np.searchsorted(self.hashes, token_hashes, "right") - first_match
        rule_offsets = self.filed[ranges(first_match, n_rules)] * len(addresses)
        pair_keys, _ = count_by_key(
            rule_offsets + np.repeat(parent_indices(n_tokens), n_rules)
        )
        rule_idxs, rows = np.divmod(pair_keys, len(addresses))
        starts, _ = find_runs(rule_idxs)
        rows_by_rule = dict(zip(rule_idxs[starts].tolist(), np.split(rows, starts[1:])))
        rows_by_rule |= dict.fromkeys(self.unfiled, np.arange(len(addresses)))
        return ((rule_idx, rows_by_rule[rule_idx]) for rule_idx in sorted(rows_by_rule))


def _matches_rule(rule: Rule, addresses: pa.Array) -> np.ndarray:
    if rule.host_only:
        addresses = pc.replace_substring_regex(addresses, "(?s)[/?].*", "")
    if not rule.match_case:
        addresses = pc.ascii_lower(addresses)
    return pc.match_substring_regex(addresses, rule.regex()).to_numpy(
        zero_copy_only=False
    )


def _extract(url: Column, regex: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), regex, 1)


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _address(url: Column) -> Column:
    return concat(url_host(url), _extract(url, r"://[^/?#]*([^#]*)"))
