"""DuckDB SQL reference queries that reproduce the results of some ``jobs`` from the same tables."""

_LOWERCASED_DOCS_SQL = """
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents"""

EXACT_COPIES = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
    FROM ({_LOWERCASED_DOCS_SQL}) WINDOW equal AS (PARTITION BY text)"""


def _build_similar_groups_sql(n_words: int, percent: int) -> str:
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER text" for offset in range(n_words)
    )
    return rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERCASED_DOCS_SQL})),
    words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', {lead_exprs}) AS shingle
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - {n_words - 1}, 1)),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common.n >= {percent} * (a.n + b.n - common.n)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL"""


NEAR_COPY_GROUPS = _build_similar_groups_sql(4, 85)

NEAR_DUPLICATES_TO_KEEP = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_build_similar_groups_sql(2, 80)})"
)

# Continues a WITH clause that defines a ``labelled`` CTE with the columns of ``embeddings``.
HARD_NEGATIVES_QUERY_BODY = """
    quantized AS MATERIALIZED (
        SELECT vec_id, label, [floor(256 * entry::DOUBLE) FOR entry IN embedding] AS vector FROM labelled
        WHERE label IS NOT NULL AND len(embedding) = len([1 FOR entry IN embedding IF isfinite(entry)])),
    scores AS MATERIALIZED (
        SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_kin,
               list_inner_product(a.vector, b.vector)::BIGINT AS score
        FROM quantized a JOIN quantized b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0),
    positives AS (
        SELECT * FROM scores WHERE is_kin
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, p.vec_id AS positive_id,
           row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
           n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scores n USING (anchor_id)
    WHERE NOT n.is_kin AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score QUALIFY rank <= 3"""

HARD_NEGATIVES = (
    f"WITH labelled AS (SELECT * FROM embeddings), {HARD_NEGATIVES_QUERY_BODY}"
)

# Continues a WITH clause that defines a ``spoken`` CTE with the columns of ``conversations``. Omits the output
# columns that depend on window boundaries.
CONVERSATION_DIGESTS_QUERY_BODY = """
    turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM spoken),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS turns,
               string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
    FROM joined"""

CONVERSATION_DIGESTS = (
    f"WITH spoken AS (SELECT * FROM conversations), {CONVERSATION_DIGESTS_QUERY_BODY}"
)
