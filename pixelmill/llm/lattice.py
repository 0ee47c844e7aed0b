"""SentencePiece word encoding, implemented as a lattice search with DataFrame operations.

Each word is exploded into substrings up to the maximum piece length, which are equi-joined to the
piece table; the matches are the edges of its lattice. Edges are grouped by word, and ``aggregate``
runs the Viterbi recurrence over them.

For a unigram model, the highest-scoring path is the encoding. A BPE model merges greedily instead,
and its encoding is the unique path in which no merge would apply across two adjacent pieces
(Berglund and van der Merwe, 2023). The search rejects those transitions, so both model types match
the output of the ``sentencepiece`` library exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.llm.frames import materialise
from pixelmill.llm.piece_model import (
    INFINITE_RANK,
    PIECE_TABLE_SCHEMA,
    STAGES_SCHEMA,
    PieceModel,
)
from pixelmill.session import create_small_dataframe

# The span from ``start`` to ``stop`` is keyed by ``stop * _SPAN + start``, also the edge sort key.
_SPAN = 2**12
# The left piece's last symbol ``t`` and the right piece's first symbol ``h`` merge if they exist at
# the same time and form a piece that takes priority over the merges that would consume either one.
_CROSSES_BOUNDARY_SQL = f"""exists(paths[edge.start].last.tail, t -> exists(edge.head, h ->
    t.since <= h.until AND h.since < t.until
    AND nvl(ranks[edge.start * {_SPAN + 1} + h.n * {_SPAN} - t.n], {INFINITE_RANK})
        < least(t.hold, h.hold + 1)))"""
# ``paths[i]`` holds the score and last edge of the best path through the first i characters. Ties
# go to the longer last piece because it sorts first.
_VITERBI_SQL = f"""aggregate(
    edges,
    array(named_struct('score', 0D, 'last', get(edges, -1))),
    (paths, edge) -> CASE
        WHEN get(paths, edge.stop).score >= paths[edge.start].score + edge.score THEN paths
        WHEN {_CROSSES_BOUNDARY_SQL} THEN paths
        ELSE array_append(
            if(size(paths) > edge.stop, slice(paths, 1, edge.stop), paths),
            named_struct('score', paths[edge.start].score + edge.score, 'last', edge))
        END,
    paths -> aggregate(
        reverse(paths.last),
        array(element_at(paths, -1).last),
        (path, edge) -> if(edge.stop = path[0].start, array_prepend(path, edge), path)).id)"""


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Return the model's piece table with a broadcast hint; ``PieceModel`` validates its size."""
    return F.broadcast(
        materialise(
            create_small_dataframe(spark, model.piece_rows(), PIECE_TABLE_SCHEMA)
        )
    )


def encode_words(
    words: DataFrame, piece_table: DataFrame, model: PieceModel
) -> DataFrame:
    """Add the token ``ids`` of each ``word``. Rows must be distinct and words non-empty.

    No shuffle is needed if the input is already partitioned by any of its columns.
    """
    min_start_sql = f"greatest(stop - {model.longest}, 0)"
    substrings = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr("*", f"explode(sequence({min_start_sql}, stop - 1)) AS start")
        .selectExpr("*", "substr(word, start + 1, stop - start) AS piece")
    )
    # An out-of-vocabulary character also gets an edge; its id is its negated position in the word.
    matches = substrings.join(piece_table, "piece", "left").filter(
        "id IS NOT NULL OR stop = start + 1"
    )
    default_stages_sql = (
        f"array(struct(1, -1, {INFINITE_RANK}, {INFINITE_RANK}))::{STAGES_SCHEMA}"
    )
    edge_sql = f"""struct(
        stop * {_SPAN} + start AS span, start, stop, nvl(id, -stop) AS id,
        nvl(score, {model.unknown_score}D) AS score, nvl(rank, {INFINITE_RANK}) AS rank,
        nvl(head, {default_stages_sql}) AS head, nvl(tail, {default_stages_sql}) AS tail) AS edge"""
    by_word = matches.selectExpr(*words.columns, edge_sql).groupBy(*words.columns)
    lattices = by_word.agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    with_ranks = lattices.withColumn(
        "ranks", F.map_from_arrays("edges.span", "edges.rank")
    )
    # Passing through a generator keeps Catalyst from inlining ``ranks`` into the lambdas.
    with_ranks = with_ranks.selectExpr(
        *words.columns, "inline_outer(array(struct(edges, ranks)))"
    )
    ids_sql = f"flatten(transform({_VITERBI_SQL}, id -> if(id < 0, {_fallback_ids(model)}, array(id))))"
    return with_ranks.selectExpr(*words.columns, f"{ids_sql} AS ids")


def _fallback_ids(model):
    """Build SQL for an unknown character's ids: byte fallback if supported, else the unknown id."""
    if not model.byte_ids:
        return f"array({model.unknown_id})"
    byte_ids_sql = f"array({', '.join(map(str, model.byte_ids))})"
    hex_bytes_sql = "regexp_extract_all(hex(substr(word, -id, 1)), '..', 0)"
    return (
        f"transform({hex_bytes_sql}, byte -> {byte_ids_sql}[int(conv(byte, 16, 10))])"
    )
