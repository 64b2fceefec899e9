"""Brute-force DuckDB reference queries that tests use to validate some of the corpus queries."""

_COMPONENTS = """
reached (id, other) as (select a, a from links union select id, b from reached join links on other = a),
components as (select id, min(other) as component from reached group by id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
placed as (select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place from worded),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over five_words as shingle from placed
    window five_words as (partition by doc_id order by place rows between current row and 4 following)
    qualify place <= greatest(n - 4, 1)
),
sizes as (select doc_id, count(*) as n_shingles from shingles group by doc_id),
pairs as (
    select x.doc_id as a, y.doc_id as b, count(*) as shared from shingles x join shingles y using (shingle) group by all
),
links as (
    select a, b from pairs join sizes x on a = x.doc_id join sizes y on b = y.doc_id
    where 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), {_COMPONENTS}
select doc_id, coalesce(n_shingles, 0) as n_shingles, coalesce(component, doc_id) as component_id,
    doc_id = component_id as kept
from documents left join sizes using (doc_id) left join components on doc_id = id"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
with recursive usable as materialized (
    select vec_id, embedding::double[] as vector from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding) and len([x for x in embedding if x != 0]) > 0
),
links as (
    select x.vec_id as a, y.vec_id as b from usable x join usable y on len(x.vector) = len(y.vector)
    where x.vec_id != y.vec_id and list_cosine_similarity(x.vector, y.vector) >= 0.95
), {_COMPONENTS}
select vec_id, (select count(*) from links where a = vec_id) as n_links, coalesce(component, vec_id) as component_id,
    vec_id = component_id as kept
from embeddings left join components on vec_id = id"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest from pages
),
compared as (
    select *, if(payload_bytes >= 100, min(page_id) over (partition by payload_digest), page_id) as response
    from payloads
)
select page_id, payload_bytes, payload_digest, if(page_id = response, 'response', 'revisit') as record_type,
    nullif(response, page_id) as refers_to
from compared"""
