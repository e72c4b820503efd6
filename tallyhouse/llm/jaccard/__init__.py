"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts (``join``).
2. Convert each text to a sorted array of shingle hashes. Prefix filtering on the rarest shingles
   identifies candidate matches and partitions the corpus into neighbourhoods (``sets``).
3. Split each neighbourhood into tiles by set size. Within a tile, popcounts of hashed bitmaps give
   an upper bound on each overlap, and the remaining pairs are intersected exactly (``tiles``).

No step introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from tallyhouse.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)

__all__ = ["drop_near_duplicates", "similar_pairs", "similarity_components"]
