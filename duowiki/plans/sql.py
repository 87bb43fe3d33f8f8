"""Plain-SQL statements of what several queries return, written for DuckDB
over the raw input tables registered as views under their table names.

They restate each query's rules in a second, independent form; the tests
run them and compare their rows with the Spark queries.  Hierarchy searches
are written as recursive CTEs bounded by the level limit.
"""

# Cleaned inputs and the bilingual corpus, shared by most statements.
CORPUS_CTES = r"""
page AS (SELECT DISTINCT language, page_id, page_namespace, page_title FROM wiki_page),
cl AS (SELECT DISTINCT language, cl_from, cl_to, cl_type FROM category_link),
links AS (
  SELECT p.page_id AS en_id, p.page_namespace AS namespace, p.page_title AS en_title,
         CASE WHEN strpos(l.ll_title, 'Category:') > 0
              THEN substr(l.ll_title, 1, strpos(l.ll_title, 'Category:') - 1)
                   || substr(l.ll_title, strpos(l.ll_title, 'Category:') + 9)
              ELSE l.ll_title END AS zh_title
  FROM page p JOIN langlink l ON l.ll_from = p.page_id
  WHERE p.language = 0 AND p.page_namespace IN (0, 14) AND l.ll_lang = 'zh' AND l.ll_title <> ''),
hidden AS (
  SELECT DISTINCT c.language, c.cl_from AS id
  FROM cl c JOIN hidden_marker m ON c.language = m.language AND c.cl_to = m.title),
linked AS (
  SELECT en_id AS id, 0 AS language, CASE WHEN namespace = 14 THEN 1 ELSE 0 END AS type,
         en_title AS title, zh_title AS translation, namespace
  FROM links
  UNION ALL
  SELECT p.page_id, 1, CASE WHEN p.page_namespace = 14 THEN 1 ELSE 0 END, p.page_title,
         t.translation, p.page_namespace
  FROM page p
  JOIN (SELECT namespace, zh_title, first(en_title ORDER BY en_id) AS translation
        FROM links GROUP BY namespace, zh_title) t
    ON p.language = 1 AND p.page_namespace = t.namespace AND p.page_title = t.zh_title),
pages AS (
  SELECT id, language, type, title, translation FROM linked l
  WHERE length(title) <= 191 AND length(translation) <= 191
    AND NOT EXISTS (SELECT 1 FROM hidden h WHERE h.language = l.language AND h.id = l.id)),
memberships AS (
  SELECT DISTINCT c.language, c.cl_from AS page_id, cp.page_id AS category_id
  FROM cl c
  JOIN (SELECT DISTINCT language, id FROM linked WHERE type = 0) a
    ON a.language = c.language AND a.id = c.cl_from
  JOIN page cp ON cp.language = c.language AND cp.page_namespace = 14 AND cp.page_title = c.cl_to
  WHERE NOT EXISTS (SELECT 1 FROM hidden h WHERE h.language = c.language AND h.id = cp.page_id)),
subcats AS (
  SELECT DISTINCT c.language, par.id AS category_id, c.cl_from AS subcategory_id
  FROM cl c
  JOIN (SELECT DISTINCT language, id, title FROM linked WHERE type = 1) par
    ON par.language = c.language AND par.title = c.cl_to
  JOIN page ch ON ch.language = c.language AND ch.page_id = c.cl_from AND ch.page_namespace = 14
  WHERE NOT EXISTS (SELECT 1 FROM hidden h WHERE h.language = c.language AND h.id = c.cl_from)),
pairs AS (
  SELECT a.id, a.language, a.type, a.title, a.translation, b.id AS translation_id
  FROM pages a JOIN pages b
    ON a.type = b.type AND a.language <> b.language
   AND lower(rtrim(a.translation, ' ')) = lower(rtrim(b.title, ' '))),
translated AS (
  SELECT m.language, m.page_id, m.category_id, p.translation_id AS category_translation_id
  FROM memberships m JOIN pairs p ON p.language = m.language AND p.id = m.category_id),
rd_best AS (
  SELECT language, title AS rd_title, first(id ORDER BY type, id) AS redirect_id
  FROM pages GROUP BY language, title),
rd_rows AS (
  SELECT DISTINCT r.rd_from AS id, r.language, sp.page_title AS title,
         r.rd_title AS redirect_title, b.redirect_id
  FROM page_redirect r
  JOIN rd_best b ON b.language = r.language AND b.rd_title = r.rd_title
  JOIN page sp ON sp.language = r.language AND sp.page_id = r.rd_from),
redirects AS (
  SELECT * FROM (
    SELECT id, language, title, redirect_title, redirect_id FROM rd_rows
    UNION ALL
    SELECT id, language, title, title, id FROM pages p
    WHERE NOT EXISTS (SELECT 1 FROM rd_rows r WHERE r.language = p.language AND r.id = p.id))
  WHERE length(title) <= 191),
found AS (
  SELECT b.id, b.language, pg.type, pg.title, b.translation_id, o.title AS translation_title
  FROM (SELECT language, id, min(translation_id) AS translation_id FROM pairs GROUP BY ALL) b
  JOIN pages pg ON pg.language = b.language AND pg.id = b.id
  LEFT JOIN pages o ON o.language = 1 - b.language AND o.id = b.translation_id)
"""

# Category levels and level-2 ancestors (one carried per step).
HIERARCHY_CTES = r"""
reach(language, id, level) AS (
  SELECT DISTINCT language, id, 1 FROM root_category
  UNION
  SELECT e.language, e.subcategory_id, r.level + 1
  FROM reach r JOIN subcats e ON e.language = r.language AND e.category_id = r.id
  WHERE r.level < 7),
levels AS (SELECT language, id, min(level) AS level FROM reach GROUP BY ALL),
levelled AS (
  SELECT p.id, p.language, p.type, p.title, p.translation,
         CASE WHEN p.type = 1 THEN l.level END AS level
  FROM pages p LEFT JOIN levels l ON l.language = p.language AND l.id = p.id),
lv AS (SELECT language, id, level FROM levelled WHERE type = 1 AND level IS NOT NULL),
down AS (
  SELECT e.language, e.category_id AS src, e.subcategory_id AS dst, c.level
  FROM subcats e
  JOIN lv p ON p.language = e.language AND p.id = e.category_id
  JOIN lv c ON c.language = e.language AND c.id = e.subcategory_id
  WHERE c.level = p.level + 1),
root_of AS (
  SELECT e.language, e.subcategory_id AS l2, min(e.category_id) AS l1
  FROM subcats e
  JOIN (SELECT DISTINCT language, id FROM root_category) r
    ON r.language = e.language AND r.id = e.category_id
  JOIN lv ON lv.language = e.language AND lv.id = e.subcategory_id AND lv.level = 2
  GROUP BY ALL),
c2 AS (SELECT language, id AS src, id AS l2 FROM lv WHERE level = 2),
a3 AS (SELECT DISTINCT d.language, d.dst AS x, c.l2, 3 AS level FROM down d
       JOIN c2 c ON c.language = d.language AND c.src = d.src WHERE d.level = 3),
c3 AS (SELECT language, x AS src, {carry} FROM a3 GROUP BY {group}),
a4 AS (SELECT DISTINCT d.language, d.dst AS x, c.l2, 4 AS level FROM down d
       JOIN c3 c ON c.language = d.language AND c.src = d.src WHERE d.level = 4),
c4 AS (SELECT language, x AS src, {carry} FROM a4 GROUP BY {group}),
a5 AS (SELECT DISTINCT d.language, d.dst AS x, c.l2, 5 AS level FROM down d
       JOIN c4 c ON c.language = d.language AND c.src = d.src WHERE d.level = 5),
c5 AS (SELECT language, x AS src, {carry} FROM a5 GROUP BY {group}),
a6 AS (SELECT DISTINCT d.language, d.dst AS x, c.l2, 6 AS level FROM down d
       JOIN c5 c ON c.language = d.language AND c.src = d.src WHERE d.level = 6),
c6 AS (SELECT language, x AS src, {carry} FROM a6 GROUP BY {group}),
a7 AS (SELECT DISTINCT d.language, d.dst AS x, c.l2, 7 AS level FROM down d
       JOIN c6 c ON c.language = d.language AND c.src = d.src WHERE d.level = 7),
ancestors AS (
  SELECT r.l1 AS l1_category_id, a.l2 AS l2_category_id, a.language, a.level,
         a.x AS subcategory_id
  FROM (SELECT * FROM a3 UNION ALL SELECT * FROM a4 UNION ALL SELECT * FROM a5
        UNION ALL SELECT * FROM a6 UNION ALL SELECT * FROM a7) a
  LEFT JOIN root_of r ON r.language = a.language AND r.l2 = a.l2)
"""

CARRY_ONE = {"carry": "min(l2) AS l2", "group": "language, x"}
CARRY_ALL = {"carry": "l2", "group": "language, x, l2"}

# Parsed view-log lines at or above the threshold of 100 views.
VIEW_CTES = r"""
view_fields AS (
  SELECT file_name, line,
         CASE WHEN starts_with(file_name, 'en-') THEN 0
              WHEN starts_with(file_name, 'zh-') THEN 1 END AS language,
         regexp_extract_all(line, '\S+') AS f
  FROM view_line),
view_decoded AS (
  SELECT file_name, language, f,
         CASE WHEN strpos(f[2], '%') > 0 THEN try(url_decode(f[2])) ELSE f[2] END AS decoded,
         coalesce(try_cast(nullif(regexp_extract(coalesce(f[3], ''), '^[0-9]+'), '') AS BIGINT), 0)
           AS views
  FROM view_fields WHERE language IS NOT NULL AND len(f) >= 2),
views AS (
  SELECT file_name, language,
         regexp_replace(decoded, '^(.*?):category:', '\1', 'is') AS title, views
  FROM view_decoded WHERE decoded IS NOT NULL AND views >= 100)
"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


LANGUAGE_LINKS_SQL = _with(CORPUS_CTES) + "SELECT en_id, namespace, en_title, zh_title FROM links"
HIDDEN_CATEGORIES_SQL = _with(CORPUS_CTES) + "SELECT language, id FROM hidden"
BILINGUAL_PAGES_SQL = _with(CORPUS_CTES) + "SELECT id, language, type, title, translation FROM pages"
PAGE_CATEGORY_EDGES_SQL = _with(CORPUS_CTES) + "SELECT language, page_id, category_id FROM memberships"
SUBCATEGORY_EDGES_SQL = _with(CORPUS_CTES) + "SELECT language, category_id, subcategory_id FROM subcats"
TRANSLATION_PAIRS_SQL = _with(CORPUS_CTES) + "SELECT * FROM pairs"
TRANSLATED_CATEGORY_EDGES_SQL = _with(CORPUS_CTES) + "SELECT * FROM translated"
REDIRECT_TABLE_SQL = _with(CORPUS_CTES) + "SELECT id, language, title, redirect_title, redirect_id FROM redirects"
LOOKUP_PAGES_SQL = _with(CORPUS_CTES) + "SELECT * FROM found"

REDIRECT_TABLE_BY_NAMESPACE_SQL = _with(CORPUS_CTES, r"""
ns_best AS (
  SELECT language, title AS rd_title, CASE WHEN type = 0 THEN 0 ELSE 14 END AS ns,
         first(id ORDER BY type, id) AS redirect_id
  FROM pages GROUP BY ALL),
ns_rows AS (
  SELECT DISTINCT r.rd_from AS id, r.language, sp.page_title AS title,
         r.rd_title AS redirect_title, b.redirect_id
  FROM page_redirect r
  JOIN ns_best b ON b.language = r.language AND b.rd_title = r.rd_title AND b.ns = r.rd_namespace
  JOIN page sp ON sp.language = r.language AND sp.page_id = r.rd_from)
""") + r"""
SELECT * FROM (
  SELECT id, language, title, redirect_title, redirect_id FROM ns_rows
  UNION ALL
  SELECT id, language, title, title, id FROM pages p
  WHERE NOT EXISTS (SELECT 1 FROM ns_rows r WHERE r.language = p.language AND r.id = p.id))
WHERE length(title) <= 191
"""

REDIRECT_CHAINS_SQL = r"""
WITH page AS (SELECT DISTINCT language, page_id, page_title FROM wiki_page),
rd AS (SELECT DISTINCT language, rd_from, rd_title FROM page_redirect)
SELECT DISTINCT r1.language, r1.rd_from AS redirect_id, r2.rd_from AS via_redirect_id,
       r2.rd_title AS final_title
FROM rd r1
JOIN page p ON p.language = r1.language AND p.page_title = r1.rd_title
JOIN rd r2 ON r2.language = p.language AND r2.rd_from = p.page_id
WHERE r1.rd_from <> r2.rd_from
"""

CATEGORY_LEVELS_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE)) + "SELECT * FROM levelled"
CATEGORY_ANCESTORS_SQL = (_with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE))
                          + "SELECT * FROM ancestors")
CATEGORY_ANCESTORS_CARRY_ALL_SQL = (_with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ALL))
                                    + "SELECT * FROM ancestors")
CATEGORY_LEVEL_HISTOGRAM_SQL = (_with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE))
                                + "SELECT language, level, count(*) AS category_count "
                                  "FROM levelled WHERE type = 1 GROUP BY ALL")

PROFILE_CTES = r"""
arts AS (SELECT language, id FROM found WHERE type = 0),
direct_rows AS (
  SELECT m.language, m.page_id AS id, l.level, l.id AS cid, l.title, l.translation
  FROM memberships m
  JOIN arts a ON a.language = m.language AND a.id = m.page_id
  JOIN levelled l ON l.language = m.language AND l.id = m.category_id
  WHERE l.level BETWEEN 1 AND 4),
indirect AS (
  SELECT u.language, u.page_id, u.level, u.category_id, p.title, p.translation,
         count(*) AS repeat_count
  FROM (SELECT m.language, m.page_id, 1 AS level, an.l1_category_id AS category_id
        FROM memberships m JOIN arts a ON a.language = m.language AND a.id = m.page_id
        JOIN ancestors an ON an.language = m.language AND an.subcategory_id = m.category_id
        UNION ALL
        SELECT m.language, m.page_id, 2, an.l2_category_id
        FROM memberships m JOIN arts a ON a.language = m.language AND a.id = m.page_id
        JOIN ancestors an ON an.language = m.language AND an.subcategory_id = m.category_id) u
  LEFT JOIN pages p ON p.language = u.language AND p.id = u.category_id
  GROUP BY ALL),
topic AS (
  SELECT DISTINCT language, root_id, page_id FROM (
    SELECT language, cid AS root_id, id AS page_id FROM direct_rows WHERE level = 1
    UNION ALL
    SELECT language, category_id, page_id FROM indirect WHERE level = 1))
"""

INDIRECT_CATEGORIES_SQL = (_with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), PROFILE_CTES)
                           + "SELECT * FROM indirect")

# Lists flattened to text so that rows compare as plain values.
DIRECT_CATEGORIES_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), PROFILE_CTES) + r"""
SELECT a.language, a.id,
  coalesce(string_agg(CASE WHEN d.level = 1 THEN d.cid || ':' || d.title || ':' || d.translation END, '|' ORDER BY d.cid), '') AS direct_l1,
  coalesce(string_agg(CASE WHEN d.level = 2 THEN d.cid || ':' || d.title || ':' || d.translation END, '|' ORDER BY d.cid), '') AS direct_l2,
  coalesce(string_agg(CASE WHEN d.level = 3 THEN d.cid || ':' || d.title || ':' || d.translation END, '|' ORDER BY d.cid), '') AS direct_l3,
  coalesce(string_agg(CASE WHEN d.level = 4 THEN d.cid || ':' || d.title || ':' || d.translation END, '|' ORDER BY d.cid), '') AS direct_l4
FROM arts a LEFT JOIN direct_rows d ON d.language = a.language AND d.id = a.id
GROUP BY a.language, a.id
"""

TOPIC_ARTICLE_COUNTS_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), PROFILE_CTES) + r"""
SELECT t.language, t.root_id, p.title, count(*) AS article_count
FROM topic t LEFT JOIN pages p ON p.language = t.language AND p.id = t.root_id
GROUP BY ALL
"""

REDIRECT_ALIASES_SQL = _with(CORPUS_CTES) + r"""
SELECT f.language, f.id,
  coalesce((SELECT string_agg(r.title, '|' ORDER BY r.title) FROM redirects r
            WHERE r.language = f.language AND r.redirect_id = f.id AND r.id <> r.redirect_id), '')
    AS aliases,
  coalesce((SELECT string_agg(r.title, '|' ORDER BY r.title) FROM redirects r
            WHERE r.language = 1 - f.language AND r.redirect_id = f.translation_id
              AND r.id <> r.redirect_id), '') AS translation_aliases
FROM found f
"""

CATEGORY_DIVERGENCE_CTES = r"""
base AS (
  SELECT translation_id AS en_page_id, translation AS en_title, id AS zh_page_id, title AS zh_title
  FROM pairs WHERE language = 1 AND type = 0),
en_l AS (SELECT page_id, list(category_id) AS l FROM translated WHERE language = 0 GROUP BY page_id),
zh_l AS (SELECT page_id, list(category_translation_id) AS l FROM translated WHERE language = 1
         GROUP BY page_id),
div AS (
  SELECT b.*, coalesce(e.l, []) AS en, coalesce(z.l, []) AS zh
  FROM base b LEFT JOIN en_l e ON e.page_id = b.en_page_id LEFT JOIN zh_l z ON z.page_id = b.zh_page_id),
divergence AS (
  SELECT en_page_id, en_title, zh_page_id, zh_title,
         len(en) AS en_category_count,
         len(list_filter(en, lambda x: NOT list_contains(zh, x))) AS en_category_differ_count,
         len(zh) AS zh_category_count,
         len(list_filter(zh, lambda x: NOT list_contains(en, x))) AS zh_category_differ_count,
         len(list_intersect(en, zh)) AS shared_category_count
  FROM div)
"""

CATEGORY_DIVERGENCE_SQL = _with(CORPUS_CTES, CATEGORY_DIVERGENCE_CTES) + "SELECT * FROM divergence"
DIVERGENCE_SUMMARY_SQL = _with(CORPUS_CTES, CATEGORY_DIVERGENCE_CTES) + r"""
SELECT count(*) AS page_count,
       count(*) FILTER (WHERE en_category_differ_count > 0) AS en_differ_pages,
       count(*) FILTER (WHERE zh_category_differ_count > 0) AS zh_differ_pages,
       count(*) FILTER (WHERE shared_category_count > 0) AS shared_pages
FROM divergence
"""

ROOT_TRANSLATION_COVERAGE_SQL = r"""
WITH page AS (SELECT DISTINCT language, page_id, page_title FROM wiki_page)
SELECT r.id AS root_id, p.page_title AS title, l.ll_title AS zh_link
FROM (SELECT DISTINCT id FROM root_category WHERE language = 0) r
LEFT JOIN page p ON p.language = 0 AND p.page_id = r.id
LEFT JOIN langlink l ON l.ll_from = r.id AND l.ll_lang = 'zh'
"""

ROOT_CTES = r"""
page AS (SELECT DISTINCT language, page_id, page_title FROM wiki_page WHERE language = 0),
cl AS (SELECT DISTINCT cl_from, cl_to, cl_type FROM category_link WHERE language = 0),
root_titles AS (
  SELECT DISTINCT page_title AS t FROM page
  WHERE page_id IN (SELECT id FROM root_category WHERE language = 0)),
root_subs AS (
  SELECT c.cl_to AS root_title, c.cl_from AS subcategory_id, p.page_title AS subcategory_title
  FROM cl c JOIN page p ON p.page_id = c.cl_from
  WHERE c.cl_type = 'subcat' AND c.cl_to IN (SELECT t FROM root_titles))
"""

ROOT_SUBCATEGORIES_SQL = _with(ROOT_CTES) + "SELECT * FROM root_subs"
ROOT_SUBCATEGORIES_TRANSLATED_SQL = _with(ROOT_CTES) + r"""
SELECT * FROM root_subs
WHERE subcategory_id IN (SELECT ll_from FROM langlink WHERE ll_lang = 'zh')
"""

_TWO_HOP = r"""
SELECT DISTINCT cl_from, cl_to, cl_type FROM cl
WHERE cl_to IN (
  SELECT p.page_title FROM cl c JOIN page p ON p.page_id = c.cl_from
  WHERE c.cl_type = '{via}' AND c.cl_to IN (SELECT t FROM root_titles))
"""
TWO_HOP_MEMBERS_SQL = _with(ROOT_CTES) + _TWO_HOP.format(via="page")
TWO_HOP_MEMBERS_VIA_SUBCAT_SQL = _with(ROOT_CTES) + _TWO_HOP.format(via="subcat")

READ_PAGE_VIEWS_SQL = _with(VIEW_CTES) + "SELECT language, title, views FROM views"

PAGE_VIEW_TOTALS_SQL = _with(CORPUS_CTES, VIEW_CTES) + r"""
SELECT p.id, p.language, p.type, p.title, p.translation, coalesce(v.view_count, 0) AS view_count
FROM pages p
LEFT JOIN (
  SELECT c.language, c.id, sum(t.views) AS view_count
  FROM (SELECT language, title, sum(views) AS views FROM views GROUP BY ALL) t
  JOIN (SELECT language, title, first(id ORDER BY type, id) AS id FROM pages GROUP BY ALL) c
    ON c.language = t.language AND c.title = t.title
  GROUP BY ALL) v ON v.language = p.language AND v.id = p.id
"""

VIA_REDIRECTS_CTES = r"""
typed AS (
  SELECT r.language, r.title, p.type, p.id
  FROM redirects r JOIN pages p ON p.language = r.language AND p.id = r.redirect_id),
by_title AS (SELECT language, title, first(id ORDER BY type, id) AS id FROM typed GROUP BY ALL),
by_key AS (
  SELECT language, lower(rtrim(title, ' ')) AS k, first(id ORDER BY type, id) AS id
  FROM typed GROUP BY ALL),
resolved AS (
  SELECT t.language, coalesce(e.id, k.id) AS id, t.views
  FROM (SELECT language, title, sum(views) AS views FROM views GROUP BY ALL) t
  LEFT JOIN by_title e ON e.language = t.language AND e.title = t.title
  LEFT JOIN by_key k ON k.language = t.language AND k.k = lower(rtrim(t.title, ' '))),
totals AS (
  SELECT p.id, p.language, p.type, p.title, p.translation, coalesce(v.view_count, 0) AS view_count
  FROM pages p
  LEFT JOIN (SELECT language, id, sum(views) AS view_count FROM resolved
             WHERE id IS NOT NULL GROUP BY ALL) v
    ON v.language = p.language AND v.id = p.id)
"""

PAGE_VIEW_TOTALS_VIA_REDIRECTS_SQL = _with(CORPUS_CTES, VIEW_CTES, VIA_REDIRECTS_CTES) + "SELECT * FROM totals"

TOP_VIEWED_PAGES_SQL = _with(CORPUS_CTES, VIEW_CTES, VIA_REDIRECTS_CTES) + r"""
SELECT * FROM (
  SELECT language, row_number() OVER (PARTITION BY language ORDER BY view_count DESC, id) AS rank,
         id, title, translation, view_count
  FROM totals WHERE type = 0)
WHERE rank <= 100
"""

TOPIC_VIEW_TOTALS_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), PROFILE_CTES,
                              VIEW_CTES, VIA_REDIRECTS_CTES) + r"""
SELECT t.language, t.root_id, p.title, count(*) AS article_count,
       sum(coalesce(v.view_count, 0)) AS view_count
FROM topic t
LEFT JOIN totals v ON v.language = t.language AND v.id = t.page_id
LEFT JOIN pages p ON p.language = t.language AND p.id = t.root_id
GROUP BY ALL
"""

UNTRANSLATED_POPULAR_PAGES_SQL = _with(VIEW_CTES) + r"""
, page AS (SELECT DISTINCT language, page_id, page_namespace, page_title FROM wiki_page),
cand AS (
  SELECT page_id, page_title AS title FROM page
  WHERE language = 0 AND page_namespace = 0
    AND page_id NOT IN (SELECT rd_from FROM page_redirect WHERE language = 0)
    AND page_id NOT IN (SELECT ll_from FROM langlink WHERE ll_lang = 'zh' AND ll_title <> '')),
scored AS (
  SELECT c.page_id, c.title, coalesce(v.views, 0) AS view_count
  FROM cand c LEFT JOIN (SELECT title, sum(views) AS views FROM views WHERE language = 0
                         GROUP BY title) v ON v.title = c.title)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY view_count DESC, page_id) AS rank, page_id, title, view_count
  FROM scored) WHERE rank <= 100
"""

QUARANTINE_BAD_VIEW_LINES_SQL = _with(r"""
vf AS (
  SELECT file_name, line, regexp_extract_all(line, '\S+') AS f FROM view_line
  WHERE starts_with(file_name, 'en-') OR starts_with(file_name, 'zh-'))
""") + r"""
SELECT file_name, line,
  CASE WHEN len(f) < 2 THEN 'short'
       WHEN strpos(f[2], '%') > 0 AND try(url_decode(f[2])) IS NULL THEN 'bad_title'
       WHEN f[3] IS NULL OR NOT regexp_full_match(f[3], '[0-9]+') THEN 'bad_views' END AS reason
FROM vf
WHERE len(f) < 2 OR (strpos(f[2], '%') > 0 AND try(url_decode(f[2])) IS NULL)
   OR f[3] IS NULL OR NOT regexp_full_match(f[3], '[0-9]+')
"""

LINK_HASHTAGS_SQL = _with(CORPUS_CTES, r"""
tags AS (
  SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no) AS id,
         regexp_extract(line, '^\s*(\S+)', 1) AS name
  FROM hashtag_line WHERE regexp_extract(line, '^\s*(\S+)', 1) <> ''),
best AS (
  SELECT lower(rtrim(title, ' ')) AS k, first(language ORDER BY language, type, id) AS language,
         first(id ORDER BY language, type, id) AS id
  FROM pages GROUP BY 1)
""") + r"""
SELECT t.source, t.id AS hashtag_id, b.id AS wiki_page_id, b.language, t.name AS wiki_page_title,
       1 AS score
FROM tags t JOIN best b ON b.k = lower(rtrim(t.name, ' '))
"""

READ_HASHTAGS_SQL = r"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no) AS id,
       regexp_extract(line, '^\s*(\S+)', 1) AS name
FROM hashtag_line WHERE regexp_extract(line, '^\s*(\S+)', 1) <> ''
"""

READ_HOT_PAGES_SQL = r"""
SELECT line_no, CAST(split_part(line, '|', 1) AS BIGINT) AS page_id, line
FROM hot_page_line
WHERE regexp_full_match(split_part(line, '|', 1), '[+-]?[0-9]+')
  AND try_cast(split_part(line, '|', 1) AS BIGINT) IS NOT NULL
  AND len(string_split(regexp_replace(line, '\|+$', ''), '|')) >= 2
"""

READ_EXCLUDED_IDS_SQL = r"""
SELECT DISTINCT CAST(line AS BIGINT) AS id FROM excluded_line
WHERE regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS BIGINT) IS NOT NULL
"""

READ_KEYWORDS_SQL = r"""
SELECT line_no, language, string_split(regexp_replace(line, ',+$', ''), ',')[2] AS keyword
FROM keyword_line
WHERE regexp_replace(line, ',+$', '') <> ''
  AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 2
"""

READ_SOURCE_TABLES_SQL = r"""
SELECT language, 'wiki_page' AS table_name, count(*) AS row_count FROM wiki_page GROUP BY ALL
UNION ALL SELECT 0, 'langlink', count(*) FROM langlink
UNION ALL SELECT language, 'category_link', count(*) FROM category_link GROUP BY ALL
UNION ALL SELECT language, 'page_redirect', count(*) FROM page_redirect GROUP BY ALL
"""

MATCH_TITLE_EXACT_SQL = _with(CORPUS_CTES, r"""
kw AS (
  SELECT DISTINCT language, string_split(regexp_replace(line, ',+$', ''), ',')[2] AS keyword
  FROM keyword_line
  WHERE regexp_replace(line, ',+$', '') <> ''
    AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 2),
arts AS (SELECT * FROM found WHERE type = 0)
""") + r"""
SELECT k.keyword, k.language, 'EXACT_MATCH_TITLE' AS match_type,
       CASE WHEN a.language = 0 THEN a.id ELSE a.translation_id END AS en_id,
       CASE WHEN a.language = 0 THEN a.translation_id ELSE a.id END AS zh_id,
       a.title, 1 AS score,
       coalesce((SELECT string_agg(r.title, '|' ORDER BY r.title) FROM redirects r
                 WHERE r.language = a.language AND r.redirect_id = a.id AND r.id <> r.redirect_id),
                '') AS redirected_titles
FROM kw k JOIN arts a ON a.language = k.language
 AND rtrim(lower(replace(a.title, '_', ' ')), ' ') = rtrim(lower(replace(k.keyword, '_', ' ')), ' ')
"""

PAGE_VIEW_TREND_SQL = _with(CORPUS_CTES, VIEW_CTES, r"""
typed AS (
  SELECT r.language, r.title, p.type, p.id
  FROM redirects r JOIN pages p ON p.language = r.language AND p.id = r.redirect_id),
by_title AS (SELECT language, title, first(id ORDER BY type, id) AS id FROM typed GROUP BY ALL),
by_key AS (
  SELECT language, lower(rtrim(title, ' ')) AS k, first(id ORDER BY type, id) AS id
  FROM typed GROUP BY ALL),
dated AS (
  SELECT language, title, strptime(substr(file_name, 4, 8), '%Y%m%d')::DATE AS day, views
  FROM views)
""") + r"""
SELECT d.language, coalesce(e.id, k.id) AS id, p.title, d.day, sum(d.views) AS view_count
FROM dated d
LEFT JOIN by_title e ON e.language = d.language AND e.title = d.title
LEFT JOIN by_key k ON k.language = d.language AND k.k = lower(rtrim(d.title, ' '))
JOIN pages p ON p.language = d.language AND p.id = coalesce(e.id, k.id) AND p.type = 0
GROUP BY ALL
"""

HASHTAG_TOPIC_COUNTS_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), PROFILE_CTES, r"""
tags AS (
  SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no) AS id,
         regexp_extract(line, '^\s*(\S+)', 1) AS name
  FROM hashtag_line WHERE regexp_extract(line, '^\s*(\S+)', 1) <> ''),
best AS (
  SELECT lower(rtrim(title, ' ')) AS k, first(language ORDER BY language, type, id) AS language,
         first(id ORDER BY language, type, id) AS id
  FROM pages GROUP BY 1),
linked_tags AS (
  SELECT t.source, b.language, b.id AS page_id
  FROM tags t JOIN best b ON b.k = lower(rtrim(t.name, ' ')))
""") + r"""
SELECT l.source, l.language, t.root_id, p.title, count(*) AS tag_count,
       count(DISTINCT l.page_id) AS page_count
FROM linked_tags l
JOIN topic t ON t.language = l.language AND t.page_id = l.page_id
LEFT JOIN pages p ON p.language = l.language AND p.id = t.root_id
GROUP BY ALL
"""

CONTENT_CTES = r"""
responses AS (
  SELECT request_no, language, try(json(body)) AS j FROM content_response WHERE body IS NOT NULL),
entries AS (
  SELECT r.request_no, r.language, e.key, e.value AS entry, row_number() OVER (
           PARTITION BY r.request_no ORDER BY e.id) AS pos
  FROM responses r, json_each(json_extract(r.j, '$.query.pages')) e
  WHERE r.j IS NOT NULL AND json_type(json_extract(r.j, '$.query.pages')) = 'OBJECT'),
revisions AS (
  SELECT request_no, pos, language, try_cast(key AS BIGINT) AS page_id,
         json_extract(entry, '$.revisions') AS revs
  FROM entries),
content AS (
  SELECT language, page_id,
         arg_max(json_extract_string(revs, '/0/*'), (request_no, pos)) AS content
  FROM revisions
  WHERE page_id IS NOT NULL AND json_type(revs) = 'ARRAY' AND json_array_length(revs) > 0
  GROUP BY ALL)
"""

EXTRACT_PAGE_CONTENT_SQL = _with(CONTENT_CTES) + "SELECT language, page_id, content FROM content"
PAGES_MISSING_CONTENT_SQL = _with(CORPUS_CTES, CONTENT_CTES) + r"""
SELECT p.language, p.id FROM pages p
WHERE NOT EXISTS (SELECT 1 FROM content c WHERE c.language = p.language AND c.page_id = p.id)
"""
BILINGUAL_CONTENT_SQL = _with(CORPUS_CTES, CONTENT_CTES) + r"""
SELECT f.language, f.id, f.translation_id, c.content, t.content AS translation_content
FROM found f
LEFT JOIN content c ON c.language = f.language AND c.page_id = f.id
LEFT JOIN content t ON t.language = 1 - f.language AND t.page_id = f.translation_id
"""

# Statements by query name.
DIVERGENCE_BY_TOPIC_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), PROFILE_CTES,
                                CATEGORY_DIVERGENCE_CTES) + r"""
SELECT t.root_id, any_value(p.title) AS title, count(*) AS compared_count,
       sum(d.en_category_count) AS en_category_count,
       sum(d.en_category_differ_count) AS en_category_differ_count,
       sum(d.zh_category_count) AS zh_category_count,
       sum(d.zh_category_differ_count) AS zh_category_differ_count,
       sum(d.shared_category_count) AS shared_category_count,
       (sum(d.en_category_differ_count) + sum(d.zh_category_differ_count))
         / nullif(sum(d.en_category_count) + sum(d.zh_category_count), 0) AS differ_share
FROM divergence d
JOIN topic t ON t.language = 0 AND t.page_id = d.en_page_id
LEFT JOIN pages p ON p.language = 0 AND p.id = t.root_id
GROUP BY t.root_id
"""

SUGGEST_MISSING_CATEGORIES_SQL = _with(CORPUS_CTES, r"""
proposed AS (
  SELECT 1 AS language, b.id AS page_id, t.category_translation_id AS category_id
  FROM pairs b JOIN translated t ON t.language = 0 AND t.page_id = b.translation_id
  WHERE b.language = 1 AND b.type = 0
  UNION
  SELECT 0, b.translation_id, t.category_translation_id
  FROM pairs b JOIN translated t ON t.language = 1 AND t.page_id = b.id
  WHERE b.language = 1 AND b.type = 0
  EXCEPT SELECT language, page_id, category_id FROM memberships)
""") + r"""
SELECT q.language, q.page_id, p.title, q.category_id, c.title AS category_title
FROM proposed q
LEFT JOIN pages p ON p.language = q.language AND p.id = q.page_id
LEFT JOIN pages c ON c.language = q.language AND c.id = q.category_id
"""

SUGGEST_CATEGORY_LINKS_SQL = _with(CORPUS_CTES, r"""
en_cat AS (
  SELECT page_id AS id, page_title AS title FROM page
  WHERE language = 0 AND page_namespace = 14 AND page_id NOT IN (SELECT en_id FROM links)),
zh_cat AS (
  SELECT page_id AS id, page_title AS title FROM page
  WHERE language = 1 AND page_namespace = 14
    AND page_title NOT IN (SELECT zh_title FROM links WHERE namespace = 14)),
en_in AS (
  SELECT m.category_id AS c, f.id AS article FROM found f
  JOIN memberships m ON m.language = 0 AND m.page_id = f.id
  WHERE f.language = 0 AND f.type = 0 AND m.category_id IN (SELECT id FROM en_cat)),
zh_in AS (
  SELECT DISTINCT m.category_id AS z, f.id AS article FROM found f
  JOIN memberships m ON m.language = 1 AND m.page_id = f.translation_id
  WHERE f.language = 0 AND f.type = 0 AND m.category_id IN (SELECT id FROM zh_cat)),
scored AS (
  SELECT c, z, count(*) AS shared_count,
         count(*) / ((SELECT count(*) FROM en_in x WHERE x.c = e.c)
                     + (SELECT count(*) FROM zh_in y WHERE y.z = h.z) - count(*)) AS similarity
  FROM en_in e JOIN zh_in h USING (article) GROUP BY c, z)
""") + r"""
SELECT s.c AS category_id, e.title, s.z AS zh_category_id, z.title AS zh_title, s.shared_count, s.similarity
FROM (SELECT *, row_number() OVER (PARTITION BY c ORDER BY similarity DESC, shared_count DESC, z) AS place
      FROM scored) s
JOIN en_cat e ON e.id = s.c JOIN zh_cat z ON z.id = s.z
WHERE s.place = 1
"""

AUDIT_DUMP_LINKS_SQL = _with(CORPUS_CTES) + r"""
SELECT DISTINCT 'langlink' AS source, 0 AS language, l.ll_from AS from_id, l.ll_title AS title,
       CASE WHEN s.page_id IS NULL THEN 'source' ELSE 'target' END AS missing
FROM langlink l LEFT JOIN page s ON s.language = 0 AND s.page_id = l.ll_from
WHERE l.ll_lang = 'zh' AND l.ll_title <> '' AND NOT EXISTS (
  SELECT 1 FROM page t
  WHERE t.language = 1 AND t.page_namespace = s.page_namespace
    AND t.page_title = regexp_replace(l.ll_title, 'Category:', ''))
UNION ALL
SELECT DISTINCT 'category_link', c.language, c.cl_from, c.cl_to,
       CASE WHEN s.page_id IS NULL THEN 'source' ELSE 'target' END
FROM cl c LEFT JOIN page s ON s.language = c.language AND s.page_id = c.cl_from
WHERE s.page_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM page t WHERE t.language = c.language AND t.page_namespace = 14 AND t.page_title = c.cl_to)
UNION ALL
SELECT DISTINCT 'page_redirect', r.language, r.rd_from, r.rd_title,
       CASE WHEN s.page_id IS NULL THEN 'source' ELSE 'target' END
FROM page_redirect r LEFT JOIN page s ON s.language = r.language AND s.page_id = r.rd_from
WHERE s.page_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM page t
  WHERE t.language = r.language AND t.page_namespace = r.rd_namespace AND t.page_title = r.rd_title)
"""

UNTRANSLATED_POPULAR_TOPICS_SQL = _with(CORPUS_CTES, HIERARCHY_CTES.format(**CARRY_ONE), VIEW_CTES, r"""
cand AS (
  SELECT p.page_id, v.views AS view_count
  FROM page p JOIN (SELECT title, sum(views) AS views FROM views WHERE language = 0 GROUP BY title) v
    ON v.title = p.page_title
  WHERE p.language = 0 AND p.page_namespace = 0
    AND p.page_id NOT IN (SELECT rd_from FROM page_redirect WHERE language = 0)
    AND p.page_id NOT IN (SELECT ll_from FROM langlink WHERE ll_lang = 'zh' AND ll_title <> '')),
cats AS (
  SELECT k.page_id, g.page_id AS category_id
  FROM cand k JOIN cl ON cl.language = 0 AND cl.cl_from = k.page_id
  JOIN page g ON g.language = 0 AND g.page_namespace = 14 AND g.page_title = cl.cl_to
  WHERE g.page_id NOT IN (SELECT id FROM hidden WHERE language = 0)),
under AS (
  SELECT c.page_id, l.id AS root_id FROM cats c JOIN levelled l ON l.language = 0 AND l.id = c.category_id AND l.level = 1
  UNION
  SELECT c.page_id, a.l1_category_id FROM cats c JOIN ancestors a ON a.language = 0 AND a.subcategory_id = c.category_id
  WHERE a.l1_category_id IS NOT NULL)
""") + r"""
SELECT u.root_id, any_value(p.title) AS title, count(*) AS article_count, sum(k.view_count) AS view_count
FROM under u JOIN cand k USING (page_id) LEFT JOIN pages p ON p.language = 0 AND p.id = u.root_id
GROUP BY u.root_id
"""

BUILD_HOT_PAGE_LIST_SQL = "WITH trend AS (" + PAGE_VIEW_TREND_SQL + r"""),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY view_count DESC, id) AS place
  FROM trend WHERE language = 0)
SELECT id AS page_id,
       id || '|' || replace(title, '_', ' ') || '|' || string_agg(strftime(day, '%Y-%m-%d'), ',' ORDER BY day) AS line
FROM ranked WHERE place <= 100 GROUP BY id, title
"""

RELATED_ARTICLES_SQL = _with(CORPUS_CTES, r"""
article AS (SELECT id, title, translation_id FROM found WHERE language = 0 AND type = 0),
held AS (
  SELECT a.id, m.category_id FROM article a JOIN memberships m ON m.language = 0 AND m.page_id = a.id
  UNION
  SELECT a.id, t.category_translation_id FROM article a
  JOIN translated t ON t.language = 1 AND t.page_id = a.translation_id),
size AS (SELECT id, count(*) AS n FROM held GROUP BY id),
shared AS (
  SELECT a.id, b.id AS related_id, count(*) AS shared_count
  FROM held a JOIN held b ON a.category_id = b.category_id AND a.id <> b.id GROUP BY ALL),
scored AS (
  SELECT s.*, s.shared_count / (x.n + y.n - s.shared_count) AS similarity
  FROM shared s JOIN size x ON x.id = s.id JOIN size y ON y.id = s.related_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, shared_count DESC, related_id) AS rank
  FROM scored)""") + r"""
SELECT r.id, r.rank, r.related_id, a.title AS related_title, r.shared_count, r.similarity
FROM ranked r JOIN article a ON a.id = r.related_id WHERE r.rank <= 10"""

STATEMENTS = {
    "audit_dump_links": AUDIT_DUMP_LINKS_SQL,
    "build_hot_page_list": BUILD_HOT_PAGE_LIST_SQL,
    "divergence_by_topic": DIVERGENCE_BY_TOPIC_SQL,
    "suggest_category_links": SUGGEST_CATEGORY_LINKS_SQL,
    "suggest_missing_categories": SUGGEST_MISSING_CATEGORIES_SQL,
    "untranslated_popular_topics": UNTRANSLATED_POPULAR_TOPICS_SQL,
    "language_links": LANGUAGE_LINKS_SQL,
    "hidden_categories": HIDDEN_CATEGORIES_SQL,
    "bilingual_pages": BILINGUAL_PAGES_SQL,
    "page_category_edges": PAGE_CATEGORY_EDGES_SQL,
    "subcategory_edges": SUBCATEGORY_EDGES_SQL,
    "translation_pairs": TRANSLATION_PAIRS_SQL,
    "translated_category_edges": TRANSLATED_CATEGORY_EDGES_SQL,
    "redirect_table": REDIRECT_TABLE_SQL,
    "redirect_table_by_namespace": REDIRECT_TABLE_BY_NAMESPACE_SQL,
    "redirect_chains": REDIRECT_CHAINS_SQL,
    "lookup_pages": LOOKUP_PAGES_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "category_ancestors": CATEGORY_ANCESTORS_SQL,
    "category_ancestors_carry_all": CATEGORY_ANCESTORS_CARRY_ALL_SQL,
    "category_level_histogram": CATEGORY_LEVEL_HISTOGRAM_SQL,
    "indirect_categories": INDIRECT_CATEGORIES_SQL,
    "direct_categories": DIRECT_CATEGORIES_SQL,
    "topic_article_counts": TOPIC_ARTICLE_COUNTS_SQL,
    "redirect_aliases": REDIRECT_ALIASES_SQL,
    "category_divergence": CATEGORY_DIVERGENCE_SQL,
    "divergence_summary": DIVERGENCE_SUMMARY_SQL,
    "root_translation_coverage": ROOT_TRANSLATION_COVERAGE_SQL,
    "root_subcategories": ROOT_SUBCATEGORIES_SQL,
    "root_subcategories_translated": ROOT_SUBCATEGORIES_TRANSLATED_SQL,
    "two_hop_members": TWO_HOP_MEMBERS_SQL,
    "two_hop_members_via_subcat": TWO_HOP_MEMBERS_VIA_SUBCAT_SQL,
    "read_page_views": READ_PAGE_VIEWS_SQL,
    "page_view_totals": PAGE_VIEW_TOTALS_SQL,
    "page_view_totals_via_redirects": PAGE_VIEW_TOTALS_VIA_REDIRECTS_SQL,
    "top_viewed_pages": TOP_VIEWED_PAGES_SQL,
    "topic_view_totals": TOPIC_VIEW_TOTALS_SQL,
    "untranslated_popular_pages": UNTRANSLATED_POPULAR_PAGES_SQL,
    "quarantine_bad_view_lines": QUARANTINE_BAD_VIEW_LINES_SQL,
    "link_hashtags": LINK_HASHTAGS_SQL,
    "read_hashtags": READ_HASHTAGS_SQL,
    "read_hot_pages": READ_HOT_PAGES_SQL,
    "read_excluded_ids": READ_EXCLUDED_IDS_SQL,
    "read_keywords": READ_KEYWORDS_SQL,
    "read_source_tables": READ_SOURCE_TABLES_SQL,
    "match_title_exact": MATCH_TITLE_EXACT_SQL,
    "page_view_trend": PAGE_VIEW_TREND_SQL,
    "extract_page_content": EXTRACT_PAGE_CONTENT_SQL,
    "pages_missing_content": PAGES_MISSING_CONTENT_SQL,
    "bilingual_content": BILINGUAL_CONTENT_SQL,
    "hashtag_topic_counts": HASHTAG_TOPIC_COUNTS_SQL,
    "related_articles": RELATED_ARTICLES_SQL,
}
