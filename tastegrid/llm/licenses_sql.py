"""DuckDB reference SQL for the base phrase statistics of the license scan."""

BASE_PHRASE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(list_zip(words, words[2:], words[3:]), lambda w, place: {start: place - 1, label: CASE
            WHEN w[1] = 'cc' AND w[2] = 'by' THEN 'cc-by'
            WHEN w[1] = 'general' AND w[2] = 'public' AND w[3] = 'license' THEN 'gpl'
            WHEN w[1] = 'all' AND w[2] = 'rights' AND w[3] = 'reserved' THEN 'reserved'
        END}),
        lambda site: site.label IS NOT NULL
    ) AS sites
    FROM split
)
SELECT doc_id, n_words, len(sites) AS n_base, sites[1].start AS first_word, sites[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([site.label FOR site IN sites])), ','), '') AS base_labels
FROM found
"""
