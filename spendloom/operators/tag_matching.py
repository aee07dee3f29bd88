"""Match cloud line item tags to cluster labels and names.

Both sides are converted to tokens, so that a single equi-join covers all match rules.

A line item is allocated to every project that matches one of its tokens. A direct join would be quadratic: a
million line items tagged `environment=prod`, each with a distinct `app`, would each join to all production projects.
Instead, a line item's tokens are sorted from least to most selective, and each prefix of that list identifies
a group: the projects that match its last token and no earlier one. A line item's groups are disjoint,
and all line items in the example share the single large group for `environment=prod`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    over,
    select_columns,
    hint_shuffle_join,
    collect_sorted_set,
    texts,
    union_all,
    with_distinct_count,
)
from spendloom.functions.labels import explode_labels
from spendloom.functions.sql import literal, is_in
from spendloom.operators.resource_matching import CLOUD_DAY_KEYS
from spendloom.operators.tag_register import TagRegistry

# Tags that reference a project, node or cluster by name, mapped to the columns they are matched against.
_SPECIAL_TAG_COLUMNS = {
    "cluster_project": ["namespace"],
    "cluster_node": ["node"],
    "cluster_name": ["source_name", "cluster_id"],
}
_TAG_SET_KEYS = ["provider_type", "tags_json"]
_PROJECT_KEYS = ["cluster_source_id", "namespace", "data_source"]
_GROUP_KEY_EXPR = "concat(cluster_source_id, '/', prefix)"
_TOKEN_TYPE = "struct<kind:string,key:string,value:string>"


def _label_token_expr(key: str, value: str) -> str:
    return (
        f"named_struct('kind', 'label', 'key', lower({key}), 'value', lower({value}))"
    )


def _name_token_expr(key: str, value: str) -> str:
    return f"named_struct('kind', 'special', 'key', {key}, 'value', {value})"


def extract_cluster_tokens(
    pods: DataFrame, storage: DataFrame, cost_sources: DataFrame
) -> DataFrame:
    """Explode each labelled pod and mounted volume row into its label and name tokens."""
    usage = union_all(
        [
            with_columns(pods, data_source="'Pod'"),
            with_columns(storage, data_source="'Storage'"),
        ]
    )
    enriched_usage = usage.join(
        select_columns(cost_sources, "source_id", **texts("source_name", "cluster_id")),
        "source_id",
        "left",
    )
    label_tokens = f"transform(map_entries(label_set), label -> {_label_token_expr('label.key', 'label.value')})"
    name_tokens = ", ".join(
        _name_token_expr(literal(tag), column)
        for tag, columns in _SPECIAL_TAG_COLUMNS.items()
        for column in columns
    )
    return select_columns(
        enriched_usage,
        "usage_date",
        "namespace",
        "data_source",
        cluster_source_id="source_id",
        token=f"explode(concat({label_tokens}, array({name_tokens})))",
    )


def extract_cloud_tag_tokens(lines: DataFrame, registry: TagRegistry) -> DataFrame:
    """Explode each distinct `tags_json` into one row per enabled tag and token."""
    tags = explode_labels(
        registry.with_tag_set(aggregate(lines, _TAG_SET_KEYS)),
        "tag_set",
        *_TAG_SET_KEYS,
    )
    name_token = f"IF({is_in('tag_key', _SPECIAL_TAG_COLUMNS)}, {_name_token_expr('tag_key', 'tag_value')}, NULL)"
    tokens = with_columns(
        tags,
        token=f"explode(array({_label_token_expr('tag_key', 'tag_value')}, {name_token}))",
    )
    return tokens.where("token IS NOT NULL")


def find_matched_tags(
    lines: DataFrame,
    cloud_tokens: DataFrame,
    hosted_clusters: DataFrame,
    cluster_tokens: DataFrame,
) -> DataFrame:
    """Return the cloud tags that match a label or name in a cluster hosted by their source in the same month."""
    cloud_month_keys = ["provider_type", "cloud_source_id", "usage_month"]
    raw_tags = aggregate(lines, [*cloud_month_keys, "tags_json"])
    tags = aggregate(
        raw_tags.join(cloud_tokens, _TAG_SET_KEYS),
        [*cloud_month_keys, "token", "tag_key", "tag_value"],
    )
    monthly_cluster_tokens = aggregate(
        cluster_tokens, ["cluster_source_id", f"{USAGE_MONTH} AS usage_month", "token"]
    )
    return select_columns(
        tags.join(
            monthly_cluster_tokens.join(hosted_clusters, "cluster_source_id"),
            [*cloud_month_keys, "token"],
        ),
        "provider_type",
        "cloud_source_id",
        "cluster_source_id",
        "usage_month",
        "token.kind AS match_kind",
        "tag_key",
        "tag_value",
    )


def find_tag_targets(cluster_tokens: DataFrame, cloud_tokens: DataFrame) -> DataFrame:
    """Return the projects that match each cloud token, per cluster and day."""
    return (
        cluster_tokens.where("namespace IS NOT NULL")
        .join(aggregate(cloud_tokens, ["token"]), "token", "semi")
        .distinct()
    )


def build_tag_signatures(cloud_tokens: DataFrame, targets: DataFrame) -> DataFrame:
    """Build each tag set's `signature`: its tokens that match at least one project, least selective first."""
    matched_tokens = cloud_tokens.join(
        hint_shuffle_join(aggregate(targets, ["token"], narrowness="-count(*)")),
        "token",
    )
    return aggregate(
        matched_tokens,
        _TAG_SET_KEYS,
        signature=f"to_json({collect_sorted_set('struct(narrowness, token)')}.token)",
    )


def _explode_signature_prefixes(lines_with_signature: DataFrame) -> DataFrame:
    """Return each `prefix` of each day's signatures, with its last `token` and the preceding tokens in `broader`."""
    signatures = aggregate(lines_with_signature, [*CLOUD_DAY_KEYS, "signature"])
    parsed = with_columns(
        signatures, tokens=f"from_json(signature, 'array<{_TOKEN_TYPE}>')"
    )
    exploded = parsed.selectExpr("*", "posexplode_outer(tokens) AS (position, token)")
    return with_columns(
        exploded,
        broader="slice(tokens, 1, position)",
        prefix="to_json(slice(tokens, 1, position + 1))",
    )


def tag_groups(
    lines_with_signature: DataFrame, targets: DataFrame, hosted_clusters: DataFrame
) -> DataFrame:
    """Return the projects in each prefix's group per cloud source and day, limited to clusters on that source."""
    prefixes = aggregate(
        _explode_signature_prefixes(lines_with_signature),
        [*CLOUD_DAY_KEYS, "prefix", "token", "broader"],
    )
    candidates = prefixes.join(
        hint_shuffle_join(targets.join(hosted_clusters, "cluster_source_id")),
        [*CLOUD_DAY_KEYS, "token"],
    )
    broader_tokens = with_columns(candidates, token="explode_outer(broader)")
    flagged_targets = with_columns(targets, is_taken="true")
    flagged_candidates = broader_tokens.join(
        hint_shuffle_join(flagged_targets),
        ["usage_date", *_PROJECT_KEYS, "token"],
        "left",
    )
    broader_match_counts = aggregate(
        flagged_candidates,
        [*CLOUD_DAY_KEYS, "prefix", *_PROJECT_KEYS],
        taken="count(is_taken)",
    )
    return broader_match_counts.where("taken = 0").drop("taken")


def tag_shares(groups: DataFrame) -> DataFrame:
    """Assign each project in a group a `fraction` of 1, since a line item's `part` is already per project."""
    return select_columns(
        groups,
        *CLOUD_DAY_KEYS,
        *_PROJECT_KEYS,
        match_type="'tag'",
        match_key=_GROUP_KEY_EXPR,
        fraction="1D",
    )


def split_lines_by_group(
    lines_with_signature: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per line item, matched cluster and group, with the per-project allocation weight in `part`.

    A line item is split equally among its clusters, then equally among the projects of all its groups in each cluster.
    """
    signature_keys = [*CLOUD_DAY_KEYS, "signature"]
    group_sizes = aggregate(
        groups, [*CLOUD_DAY_KEYS, "prefix", "cluster_source_id"], projects="count(*)"
    )
    matched_groups = select_columns(
        _explode_signature_prefixes(lines_with_signature), *signature_keys, "prefix"
    ).join(hint_shuffle_join(group_sizes), [*CLOUD_DAY_KEYS, "prefix"])
    # Each window partition has one row per cluster and signature token, regardless of line item and project counts.
    cluster_window = over(
        signature_keys,
        "cluster_source_id NULLS LAST RANGE BETWEEN CURRENT ROW AND CURRENT ROW",
    )
    weights = select_columns(
        with_distinct_count(
            matched_groups, signature_keys, "cluster_source_id", "clusters"
        ),
        *signature_keys,
        match_type="'tag'",
        match_key=_GROUP_KEY_EXPR,
        part=f"1 / (clusters * sum(projects) {cluster_window})",
    )
    return lines_with_signature.join(hint_shuffle_join(weights), signature_keys).drop(
        "signature"
    )
