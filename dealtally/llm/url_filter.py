"""URL filtering with explicit allow/block rules, falling back to a weighted term blocklist."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    translate,
    when,
)

from dealtally.llm.frames import add_batch_columns, text_bytes

ALLOW, BLOCK = "allow", "block"

# Terms associated with pornography, gambling, pharma spam and piracy. One match blocks the URL.
STRICT_TERMS = (
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms common on those sites, in spam and on ad networks that also have benign uses. Terms that
# are usually benign get half weight.
SOFT_TERMS = {
    "ads": 1.0,
    "adserver": 1.0,
    "adult": 1.0,
    "bet": 1.0,
    "bets": 1.0,
    "betting": 1.0,
    "erotic": 1.0,
    "escort": 1.0,
    "jackpot": 1.0,
    "nude": 1.0,
    "payday": 1.0,
    "pills": 1.0,
    "poker": 1.0,
    "replica": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "spam": 1.0,
    "torrent": 1.0,
    "bonus": 0.5,
    "buy": 0.5,
    "cams": 0.5,
    "cheap": 0.5,
    "click": 0.5,
    "crack": 0.5,
    "dating": 0.5,
    "farm": 0.5,
    "free": 0.5,
    "girls": 0.5,
    "hot": 0.5,
    "loans": 0.5,
    "pharmacy": 0.5,
    "track": 0.5,
    "tracker": 0.5,
    "win": 0.5,
    "x": 0.5,
}


class Vocabulary(NamedTuple):
    """Term blocklist for URLs.

    A URL is blocked by any strict term, or by two or more distinct soft terms whose total weight
    reaches ``soft_limit``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = SOFT_TERMS
    soft_limit: float = 1.5


class UrlRule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Classify URLs, adding ``host``, ``path``, ``rule``, ``verdict`` and the matched terms.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased; the path follows the host
    up to ``?`` or ``#``. The longest matching rule takes precedence, with ties broken by rule
    order. If no rule matches, ``rule`` is null and ``vocabulary`` determines the verdict. Terms are
    matched case-insensitively against the full percent-decoded URL. Each term counts once and must
    not be adjacent to a letter. Matches are returned in ``strict_terms`` and ``soft_terms``, with
    the total soft term weight in ``soft_weight``.

    URLs that are null, empty or missing ``://`` get an empty host and path; null and empty URLs are
    allowed. Duplicate rows get identical results, existing output columns are overwritten, and
    empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    scanned_df = add_batch_columns(
        parsed_df, _TermFinder(vocabulary).scan, schema, text_bytes("url")
    )

    def get_matched_rule_field(field: str, default: Column) -> Column:
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        cases = (
            when(r.fits(col("host"), col("path")), getattr(r, field))
            for r in sorted_rules
        )
        return coalesce(*cases, default)

    meets_soft_limit = (size("soft_terms") > 1) & (
        col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = when((size("strict_terms") > 0) | meets_soft_limit, BLOCK).otherwise(
        ALLOW
    )
    rule_name = get_matched_rule_field("name", lit(None).cast("string"))
    return scanned_df.withColumns(
        {"rule": rule_name, "verdict": get_matched_rule_field("verdict", term_verdict)}
    )


class _TermFinder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._strict = {term.lower() for term in vocabulary.strict}
        self._soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in sorted(self._strict | self._soft.keys()):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def scan(self, urls: list[bytes]) -> list[list]:
        matches = [self._terms(url) for url in urls]
        soft_matches = [sorted(terms & self._soft.keys()) for terms in matches]
        weights = [sum(map(self._soft.get, terms)) for terms in soft_matches]
        return [
            [sorted(terms & self._strict) for terms in matches],
            soft_matches,
            weights,
        ]

    def _terms(self, url: bytes) -> set[str]:
        text = f" {unquote_to_bytes(url).decode(errors='replace').lower()} "
        return {
            term
            for end_index, term in (
                self._automaton.iter(text) if len(self._automaton) else ()
            )
            if not (
                text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha()
            )
        }
