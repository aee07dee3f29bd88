"""URL allowlist and blocklist matching, using a broadcast trie of reversed host labels followed by path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from spendloom.llm.documents import make_text_udf

ALLOW, BLOCK = "allow", "block"
MOST_RULE_BYTES = 8 * 2**20

_HOST_AND_PATH = re.compile(rb"://([^/?#]*)([^?#]*)")

# A trie node is a dict of up to three lookup tables: children by host label, children by path segment, and rules that
# end within the next segment, keyed by the length and then the text of their final segment.
_LABELS, _SEGMENTS, _ENDINGS = range(3)

# (rule length, host length, is block rule, rule text), ordered so that tuple comparison gives rule precedence.
_RuleEntry = tuple[int, int, bool, str]


def _get_or_create_child(node: dict, table: int, key: bytes | int) -> dict:
    return node.setdefault(table, {}).setdefault(key, {})


def _build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    root, total_bytes = {}, 0
    for rules, is_block in ((allow, False), (block, True)):
        for rule in rules:
            host, slash, path = rule.encode().partition(b"/")
            if not host:
                raise ValueError(f"the rule {rule!r} names no host")
            if (
                total_bytes := total_bytes + len(host + slash + path)
            ) > MOST_RULE_BYTES:
                raise ValueError(
                    f"the rules go to every executor, so they may take {MOST_RULE_BYTES} bytes at most"
                )
            node, (*segments, last_segment) = root, (slash + path).split(b"/")
            for label in reversed(host.lower().split(b".")):
                node = _get_or_create_child(node, _LABELS, label)
            for segment in segments:
                node = _get_or_create_child(node, _SEGMENTS, segment)
            _get_or_create_child(node, _ENDINGS, len(last_segment))[last_segment] = (
                len(rule),
                len(host),
                is_block,
                rule,
            )
    return root


def _find_matching_rules(trie: dict, host: bytes, path: bytes) -> Iterator[_RuleEntry]:
    host_node, segments = trie, path.split(b"/")
    for label in reversed(host.split(b".")):
        if not (host_node := host_node.get(_LABELS, {}).get(label)):
            return
        node = host_node
        for segment in segments:
            yield from filter(
                None,
                (
                    rules.get(segment[:length])
                    for length, rules in node.get(_ENDINGS, {}).items()
                ),
            )
            if not (node := node.get(_SEGMENTS, {}).get(segment)):
                break


def _classify_url(
    trie: dict, default: str, url: bytes
) -> tuple[str, str, str | None, str]:
    match = _HOST_AND_PATH.search(url)
    host, path = (match[1].lower(), match[2]) if match else (b"", b"")
    *_, is_block, rule = max(
        _find_matching_rules(trie, host, path), default=(default == BLOCK, None)
    )
    return (
        host.decode(errors="replace"),
        path.decode(errors="replace"),
        rule,
        BLOCK if is_block else ALLOW,
    )


def classify_urls(
    pages: DataFrame, allow: Iterable[str], block: Iterable[str], default: str = ALLOW
) -> DataFrame:
    """Classify each row's URL, returning its `page_id`, `host`, `path`, best matching `rule` and `verdict`.

    A rule such as `example.org/en/` matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest matching rule wins; ties go to the longer host, then to block rules. If no rule matches, `rule` is null
    and `verdict` is `default`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased; the path follows up to `?` or `#`.
    Both are empty for a null URL or one without `://`. Rows are classified independently, regardless of ID or URL
    length. Other columns are ignored, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(allow, block))
    schema = "host string, path string, rule string, verdict string"
    classification = make_text_udf(
        lambda url: _classify_url(trie.value, default, url), schema
    )("url")
    return pages.select("page_id", classification.alias("judged")).select(
        "page_id", "judged.*"
    )
