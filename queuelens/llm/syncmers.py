"""Document fingerprints from closed syncmers, in built-in functions only.

A text is read as a sequence of tokens: its words in lower case, and single characters in scripts that are
written without spaces. A k-mer, or run of k tokens, is a *closed syncmer* if the least of its s-mers, by
hash, is its first or its last. That depends on the k-mer alone, so a passage has the same anchors wherever
it stands, and an edit changes only the anchors that overlap it. About 2 in k - s + 1 k-mers are anchors, and
every passage of 2k - s - 1 tokens holds one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import ColumnOrName, or_default
from queuelens.llm.expressions import bind, find_all, build_array, extract_words

K = 6
S = 2
# Thai and Lao, and the Chinese and Japanese blocks.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def _tokens(text: Column) -> Column:
    """Most texts have only words, and the pattern for those alone is matched far faster."""
    return F.when(
        text.rlike(f"[{_UNSPACED_SCRIPT_RANGES}]"), find_all(text, TOKEN_PATTERN)
    ).otherwise(extract_words(text))


def fingerprint(text: ColumnOrName, k: int = K, s: int = S) -> Column:
    """The anchors of a text, in order: each one's 64-bit `hash` and the `position` of its first token.

    A text that is too short to hold a syncmer, also an empty or null one, is a single anchor as a whole.
    """
    if not 0 < s <= k - 3:
        raise ValueError(
            "Syncmers need 0 < s <= k - 3, or most k-mers would be anchors."
        )

    def anchor(value: Column, position: Column) -> Column:
        return F.struct(value.alias("hash"), position.alias("position"))

    def of_tokens(tokens: Column) -> Column:
        def of_smers(smers: Column) -> Column:
            def inner(start: Column) -> list[Column]:
                return [smers[start + step] for step in range(k - s + 1)]

            def is_closed(start: Column) -> Column:
                first, *middle, last = inner(start)
                return F.least(first, last) <= F.least(*middle)

            starts = F.filter(
                build_array(F.size(tokens) - (k - 1), lambda start: start), is_closed
            )
            return F.transform(
                starts, lambda start: anchor(F.xxhash64(*inner(start)), start)
            )

        smers = build_array(
            F.size(tokens) - (s - 1),
            lambda at: F.xxhash64(*(tokens[at + step] for step in range(s))),
        )
        whole = F.array(anchor(F.xxhash64(tokens), F.lit(0)))
        return bind(
            bind(smers, of_smers),
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(whole),
        )

    return bind(bind(F.lower(or_default(text, "")), _tokens), of_tokens)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' anchors, from 0 to 1. It estimates that of all their k-mers."""
    return F.size(F.array_intersect(one["hash"], other["hash"])) / F.size(
        F.array_union(one["hash"], other["hash"])
    )


def find_shared_passages(one: Column, other: Column, k: int = K) -> Column:
    """Where two texts agree: the `start`, `other_start` and `n_tokens` of each passage, by start.

    A passage is a chain of common anchors that touch and have the same offset between the texts. An anchor
    that a text holds several times counts where it first occurs.
    """

    def matched(merged: Column) -> Column:
        def pair(anchor: Column, index: Column) -> Column:
            following = F.get(merged, index + 1)
            start = -anchor["place"] - 1
            in_both = (
                (anchor["place"] < 0)
                & (following["place"] >= 0)
                & (anchor["hash"] == following["hash"])
            )
            return F.when(
                in_both,
                F.struct(
                    (following["place"] - start).alias("offset"), start.alias("start")
                ),
            )

        return F.sort_array(F.array_compact(F.transform(merged, pair)))

    def chained(pairs: Column) -> Column:
        def ends(side: int) -> Column:
            def is_end(pair: Column, index: Column) -> Column:
                beside = F.get(pairs, index + side)
                touches = (beside["offset"] == pair["offset"]) & (
                    F.abs(beside["start"] - pair["start"]) <= k
                )
                return ~or_default(touches, False)

            return F.filter(pairs, is_end)

        def passage(first: Column, last: Column) -> Column:
            other_start = first["start"] + first["offset"]
            length = last["start"] + k - first["start"]
            return F.struct(
                first["start"],
                other_start.alias("other_start"),
                length.alias("n_tokens"),
            )

        return F.sort_array(F.zip_with(ends(-1), ends(1), passage))

    # With one text's positions mirrored below zero, both first occurrences of a hash sort next to each other.
    mirrored = F.transform(
        one,
        lambda anchor: F.struct(
            anchor["hash"], (-anchor["position"] - 1).alias("place")
        ),
    )
    straight = F.transform(
        other,
        lambda anchor: F.struct(anchor["hash"], anchor["position"].alias("place")),
    )
    return bind(bind(F.sort_array(F.concat(mirrored, straight)), matched), chained)


def format_fingerprint(anchors: Column) -> Column:
    """A fingerprint as `position:hash` for each anchor, with hexadecimal hashes, joined by spaces."""
    return F.array_join(
        F.transform(
            anchors, lambda one: F.concat_ws(":", one["position"], F.hex(one["hash"]))
        ),
        " ",
    )


def fingerprint_documents(
    docs: DataFrame,
    k: int = K,
    s: int = S,
    text: str = "text",
    result: str = "fingerprint",
) -> DataFrame:
    """The rows with the `fingerprint` of their whole text, however long; a null text has that of an empty one.

    It depends on nothing else, so repeated rows get the same, with or without an id. Other columns stay, except
    one with the result's name; no rows give no rows.
    """
    return docs.withColumn(result, fingerprint(text, k, s))
