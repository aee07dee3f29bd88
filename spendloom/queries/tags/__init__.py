"""Tag and label queries: catalogs, the key registry and child-to-parent key mapping."""

from spendloom.queries.tags.catalogs import (
    cloud_tag_summary,
    cluster_label_summary,
    label_set_hashes,
    tag_key_listing,
    tag_value_index,
    tag_value_search,
)
from spendloom.queries.tags.settings import (
    tag_change_resummarize,
    tag_key_discovery,
    tag_mapping_apply,
)

__all__ = [
    "cloud_tag_summary",
    "cluster_label_summary",
    "label_set_hashes",
    "tag_change_resummarize",
    "tag_key_discovery",
    "tag_key_listing",
    "tag_mapping_apply",
    "tag_value_index",
    "tag_value_search",
]
