"""Column expressions for parsing URLs and matching them against static allow/block rules."""

import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.id",
    "ac.uk",
    "blogspot.com",
    "co.id",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "github.io",
    "go.id",
    "gov.uk",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"


class Rule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """Extract the host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    Only A-Z is lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host, as they do not identify the site."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def suffix_and_domain(
    hostname: Column, multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> tuple[Column, Column]:
    """Return a hostname's public suffix and registered domain (the suffix plus one label).

    For an IP address, the suffix is empty and the domain is the address itself.
    """
    suffix_label_count = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        is_known_suffix = F.substring_index(hostname, ".", -count).isin(
            list(multi_label_suffixes)
        )
        suffix_label_count = F.when(is_known_suffix, count).otherwise(
            suffix_label_count
        )

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(_IP_ADDRESS_PATTERN)
    suffix = F.when(is_ip_address, "").otherwise(last_labels(suffix_label_count))
    return suffix, F.when(is_ip_address, hostname).otherwise(
        last_labels(suffix_label_count + 1)
    )


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Block rules take precedence on ties.
    """
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
