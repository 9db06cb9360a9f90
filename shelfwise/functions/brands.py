"""Brand name canonicalisation.

Catalog and plan names vary in case and spelling within a family
(``Kestrel Outdoor``, ``KESTREL Kids``, ``kestrel``).  A rule collapses every
name that starts with a prefix, ignoring case, to one family name.  The
comparison is on the stored text: leading spaces prevent a match and accents
are not folded.  NULL stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_brand(name: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """First rule whose prefix matches wins; other names pass through."""
    out = name
    for prefix, family in reversed(list(rules)):
        starts = F.lower(F.substring(name, 1, len(prefix))) == F.lit(prefix.lower())
        out = F.when(starts, F.lit(family)).otherwise(out)
    return out
