"""DuckDB reference queries for the corpus jobs whose results can be fully expressed in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS length, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                                          lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(length - 4, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM shared
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT other, reached FROM reachable JOIN links ON one = doc_id)
    SELECT doc_id, n_shingles, min(reached) AS component_id,
           (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""

# The columns of the conversation report that do not depend on the chat template.
CONVERSATION_DIGESTS_SQL = """
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
               string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars,
           sha256(learned) AS loss_sha256
    FROM joined"""

# The columns of the license report that count the three baseline phrases.
BASELINE_LICENSE_PHRASES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
        FROM split),
    found AS (
        SELECT doc_id, place,
               concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own) AS three,
               concat_ws(' ', three, lead(word, 3) OVER own) AS four,
               CASE WHEN four = 'under the mit license' THEN 'mit'
                    WHEN four = 'apache license version 2' THEN 'apache-2'
                    WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
        FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL)
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

BENCHMARK_MATCHES_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT * FROM benchmark)
        UNION ALL SELECT false, doc_id, text FROM documents),
    counts AS MATERIALIZED (
        SELECT is_item, id, term, count(*) AS tf FROM (
            SELECT is_item, id, unnest(regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
            FROM texts)
        GROUP BY ALL),
    postings AS (SELECT id AS doc_id, term, tf FROM counts WHERE NOT is_item),
    lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
    totals AS (SELECT count(*) AS all_documents, sum(n) AS all_terms FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM postings, totals GROUP BY term, all_documents),
    norms AS (SELECT doc_id, 50 + 50 * n * all_documents // all_terms AS m FROM lengths, totals),
    scored AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
        FROM (SELECT id AS item_id, term FROM counts WHERE is_item)
        JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
        GROUP BY ALL HAVING score > 0)
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score
    FROM scored QUALIFY rank <= 50"""
