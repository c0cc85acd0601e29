"""Group spelling variants by traversing tries stored as edge tables.

Two words at edit distance 1 share either their first or their last half. The words of each length
are therefore indexed in a forward and a backward trie (Mihov and Schulz, 2004), and traversal
starts at half depth, where the branching factor is low. A search state consists of a word, its
position, a node and the edit count. Each level joins the frontier with that level's edges, and a
state that reaches a terminal node with one edit identifies a neighbour. Only deletions and
substitutions by a lower code point are explored, as the other edits follow by symmetry.

The corpus is aggregated to word counts first. Tries are never broadcast or loaded into a single
task, and the states at a hot node stay distributed across partitions.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.llm.documents import drop_null_ids
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import join_lookup, union_all
from quotevane.runtime import checkpoint

LETTER = "[A-Za-zÀ-ÿ]"

_SLICE_LENGTH = 1 << 20
# A trie is keyed by its word length, negated for a backward trie. A node is keyed by its prefix,
# i.e. the code points on the path from the root.
_NODE_KEY = ["trie", "node"]


@dataclass(frozen=True)
class SpellingConfig:
    """Word length and count thresholds, and the minimum frequency ratio for a preferred spelling.

    ``max_levels`` affects performance but never the result: for words longer than
    ``2 * max_levels`` code points, each trie edge spans multiple code points.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: int = 2
    max_levels: int = 16


def extract_words(
    documents: DataFrame, letter_pattern: str = LETTER, min_length: int = 1
) -> DataFrame:
    """Extract ``doc_id, word`` rows from ``doc_id, text``, lowercasing A-Z only.

    A word is a run of the character class ``letter_pattern``. Words shorter than ``min_length``
    code points are excluded by the regex to avoid exploding them into rows. Null and empty texts
    yield no words, long texts are processed in full in slices, and duplicate rows each count. Rows
    with a null id are dropped, and other columns are ignored.
    """
    slices = F.explode(_split_text(F.col("text"), letter_pattern)).alias("text")
    word_pattern = F.lit(f"{letter_pattern}{{{max(1, min_length)},}}+")
    matches = F.explode(F.regexp_extract_all("text", word_pattern, 0)).alias("word")
    words = drop_null_ids(documents).select("doc_id", slices).select("doc_id", matches)
    case_mapping = string.ascii_uppercase, string.ascii_lowercase
    # ``lower`` is faster but also lowercases letters outside A-Z, so use it only for ASCII words.
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", *case_mapping)
    )
    return words.withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame, method: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` given one row per ``word`` occurrence.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point.
    A word's ``form`` (preferred spelling) is its most frequent neighbour, with ties broken by code
    point order. It is null unless that neighbour occurs at least ``min_ratio`` times as often.
    ``root`` is the last word in the chain of forms.

    Null, short and rare words are dropped, long words are never truncated, and other columns are
    ignored. Empty input returns no rows.
    """
    if method.min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Filter by length after the checkpoint, or predicate pushdown would check every occurrence.
    frequent_words = checkpoint(counts.filter(F.col("n") >= method.min_count))
    vocabulary = frequent_words.filter(F.length("word") >= method.min_length)

    pairs = find_one_edit_pairs(vocabulary, method.max_levels)
    top_neighbour = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias(
        "commonest"
    )
    neighbour_stats = (
        pairs.join(vocabulary.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbour)
    )
    form_n = -F.col("commonest.minus_n")
    has_form = form_n >= method.min_ratio * F.col("n")
    words = checkpoint(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(has_form, F.col("commonest.near")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(has_form, form_n).alias("form_n"),
        )
    )
    with_roots = words.join(
        _find_roots(words.select("word", "form").dropna()), "word", "left"
    )
    root = F.coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_one_edit_pairs(
    vocabulary: DataFrame, max_levels: int = SpellingConfig.max_levels
) -> DataFrame:
    """Return all ``word, near`` pairs at edit distance 1 in a materialised, distinct vocabulary.

    Each pair appears in both orders. Pairs per word are bounded by alphabet size and word length.
    """
    oriented_words = vocabulary.select(
        F.explode(F.array(F.lit(1), F.lit(-1))).alias("way"), "word"
    )
    oriented_words = oriented_words.withColumn("word", _orient_text("word", "way"))
    frontier = _initial_states(oriented_words)
    node_groups = None
    matches = []
    is_terminal = F.length("node") == F.abs("trie")
    for level in range(max_levels):
        # A node has no more states than its parent, so stop checking for skew once no key is hot.
        if (
            node_groups is None
            or node_groups.all_hot
            or node_groups.hot_keys is not None
        ):
            node_groups = find_groups(frontier, _NODE_KEY)
        states = checkpoint(
            _advance_frontier(
                frontier,
                _build_trie_level(oriented_words, level, max_levels),
                node_groups,
            )
        )
        matches.append(states.filter(is_terminal & (F.col("node") != F.col("word"))))
        frontier = states.filter(~is_terminal)
        if frontier.isEmpty():
            break
    word = _orient_text("word", "trie")
    neighbour = _orient_text("node", "trie")
    pairs = (
        union_all(matches)
        .select(F.least(word, neighbour), F.greatest(word, neighbour))
        .distinct()
    )
    return union_all([pairs.toDF("word", "near"), pairs.toDF("near", "word")])


def _split_text(text: Column, letter_pattern: str) -> Column:
    """Slice a text at word boundaries, as an array of all its words would use far more memory."""
    # Possessive quantifiers stop the regex engine from accumulating backtracking state.
    slices = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_SLICE_LENGTH}}}+{letter_pattern}*+"), 0
    )
    return F.when(F.octet_length(text) > _SLICE_LENGTH, slices).otherwise(F.array(text))


def _orient_text(text: str, direction: str) -> Column:
    return F.when(F.col(direction) < 0, F.reverse(text)).otherwise(F.col(text))


def _initial_states(oriented_words: DataFrame) -> DataFrame:
    """Start each word with zero edits, at half depth in the tries for its length and length - 1."""
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    midpoint = F.shiftright("length", 1)
    return (
        oriented_words.select("way", "word", lengths)
        .filter("length > 0")
        .select(
            (F.col("way") * F.col("length")).alias("trie"),
            F.left("word", midpoint).alias("node"),
            "word",
            midpoint.alias("position"),
            F.lit(0).alias("edits"),
        )
    )


def _build_trie_level(
    oriented_words: DataFrame, level: int, max_levels: int
) -> DataFrame:
    """Return all trie nodes at one level, with their edge ``labels`` and subtree word counts."""
    length = F.length("word")
    midpoint = F.shiftright(length, 1)
    stride = F.ceil((length - midpoint) / max_levels).cast("int")
    depth = midpoint + level * stride
    trie = (F.col("way") * length).alias("trie")
    node = F.left("word", depth).alias("node")
    labels = F.collect_set(F.substr("word", depth + 1, stride)).alias("labels")
    return (
        oriented_words.filter(depth < length)
        .groupBy(trie, node)
        .agg(labels, F.count("*").alias("n"))
    )


def _advance_frontier(
    frontier: DataFrame, edges: DataFrame, node_groups: Groups
) -> DataFrame:
    """Advance each state along the edges that match its word exactly or with its one edit."""
    if node_groups.all_hot or node_groups.hot_keys is not None:
        joined = join_lookup(frontier, edges, _NODE_KEY, "inner", node_groups)
    else:
        joined = frontier.join(edges, _NODE_KEY)
    label = F.col("label")
    position = F.col("position")
    edits = F.col("edits")
    stride = F.length(label)
    n_to_delete = F.length("word") - F.abs("trie")
    expected_label = F.substr("word", position + 1, stride)
    is_one_edit = (
        F.levenshtein(label, F.substr("word", position + 1, stride + n_to_delete), 1)
        == 1
    )
    can_edit = (
        (edits == 0) & ((n_to_delete == 1) | (label < expected_label)) & is_one_edit
    )
    n_edits = (label != expected_label).cast("int")
    is_self_match_only = (edits == 0) & (n_to_delete == 0) & (F.col("n") == 1)
    return (
        joined.filter(~is_self_match_only)
        .withColumn("label", F.explode("labels"))
        .filter((label == expected_label) | can_edit)
        .select(
            "trie",
            F.concat("node", label).alias("node"),
            "word",
            (position + stride + n_edits * n_to_delete).alias("position"),
            (edits + n_edits).alias("edits"),
        )
    )


def _find_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts at least double along a chain of forms, so this converges in a few iterations.
    """
    unresolved = forms.withColumnRenamed("form", "root")
    resolved = []
    while not resolved or not unresolved.isEmpty():
        pointers = union_all([*resolved, unresolved]).toDF("root", "further")
        joined = checkpoint(join_lookup(unresolved, pointers, ["root"]))
        resolved.append(joined.filter(F.isnull("further")).select("word", "root"))
        unresolved = joined.select("word", F.col("further").alias("root")).dropna()
    return union_all(resolved)
