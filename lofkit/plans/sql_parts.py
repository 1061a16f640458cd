"""Shared pieces of the DuckDB reference SQL written beside the jobs.

They spell out the definitions directly (all pairs, window ranks, joins), which is what makes
them a useful check of the distributed implementations on small inputs.
"""

from __future__ import annotations


def _on(scope, left, right, extra):
    conds = [f"{left}.{c} = {right}.{c}" for c in scope] + [extra]
    return " AND ".join(conds)


def _cols(scope, alias=None):
    return "".join(f"{alias + '.' if alias else ''}{c}, " for c in scope)


def exact_edges(points_cte: str, k: int, scope=()) -> str:
    """CTE ``edges``: each point's k nearest others (ties to the lower id), from a CTE with
    ``scope..., id, features``."""
    part = ", ".join([*(f"a.{c}" for c in scope), "a.id"])
    return f"""edges AS (
  SELECT * FROM (
    SELECT {_cols(scope, 'a')}a.id, b.id AS neighbor_id,
           list_distance(a.features, b.features) AS distance,
           row_number() OVER (PARTITION BY {part}
                              ORDER BY list_distance(a.features, b.features), b.id) AS rank
    FROM {points_cte} a JOIN {points_cte} b ON {_on(scope, 'a', 'b', 'a.id <> b.id')}
  ) WHERE rank <= {k}
)"""


def lof_stages(k, scope=(), edges: str = "edges") -> str:
    """CTEs ``kd``, ``reach``, ``lrd``, ``pairs`` and ``lof`` from an edges CTE with
    ``scope..., id, rank, neighbor_id, distance``; ``k`` is a number or the column ``k``."""
    s = _cols(scope)
    se = _cols(scope, "e")
    return f"""kd AS (SELECT {s}id, distance AS k_distance FROM {edges} WHERE rank = {k}),
reach AS (
  SELECT {se}e.id, e.rank, e.neighbor_id, greatest(e.distance, kd.k_distance) AS reach_distance
  FROM {edges} e JOIN kd ON {_on(scope, 'e', 'kd', 'e.neighbor_id = kd.id')}
  WHERE e.rank <= {'e.' + k if isinstance(k, str) else k}
),
lrd AS (
  SELECT {s}id,
         CASE WHEN sum(reach_distance) = 0 THEN 'Infinity'::DOUBLE
              ELSE count(*) / sum(reach_distance) END AS lrd,
         count(*) AS edges_used
  FROM reach GROUP BY ALL
),
pairs AS (
  SELECT {se}e.id, e.rank, e.neighbor_id, p.lrd, o.lrd AS neighbor_lrd
  FROM {edges} e
  JOIN lrd p ON {_on(scope, 'e', 'p', 'e.id = p.id')}
  JOIN lrd o ON {_on(scope, 'e', 'o', 'e.neighbor_id = o.id')}
  WHERE e.rank <= {'e.' + k if isinstance(k, str) else k}
),
lof AS (
  SELECT {s}id, avg(neighbor_lrd / lrd) AS lof, count(*) AS pairs_used FROM pairs GROUP BY ALL
)"""


LISTS = """lists AS (
  SELECT * FROM (SELECT DISTINCT point_id, dataset, search_k, neighbors FROM neighbor_lists)
  WHERE point_id IN (
    SELECT point_id FROM (SELECT DISTINCT point_id, dataset, search_k, neighbors
                          FROM neighbor_lists)
    GROUP BY point_id HAVING count(*) = 1)
),
edges AS (
  SELECT point_id AS id, dataset, CAST(r.i AS INTEGER) AS rank,
         neighbors[r.i].neighbor_id AS neighbor_id, neighbors[r.i].distance AS distance
  FROM lists, LATERAL (SELECT unnest(range(1, len(neighbors) + 1)) AS i) r
)"""

CURRENT_POINTS = """latest AS (
  SELECT DISTINCT * FROM points
  QUALIFY rank() OVER (PARTITION BY point_id ORDER BY loaded_at DESC) = 1
),
cur AS (
  SELECT * FROM latest
  WHERE point_id IN (SELECT point_id FROM latest GROUP BY point_id HAVING count(*) = 1)
),
dims AS (
  SELECT dataset, d FROM (
    SELECT dataset, len(features) AS d, count(*) AS c FROM cur
    WHERE features IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY c DESC, d) = 1
),
classified AS (
  SELECT cur.*, dims.d AS dimension,
    CASE WHEN features IS NULL THEN 'null_features'
         WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
         WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'non_finite'
         WHEN dims.d IS NULL OR len(features) <> dims.d THEN 'wrong_dimension'
    END AS reason
  FROM cur LEFT JOIN dims USING (dataset)
),
current_points AS (
  SELECT point_id, dataset, features, tag, observed_at, loaded_at FROM classified
  WHERE reason IS NULL
),
sets AS (SELECT dataset, point_id AS id, features FROM current_points)"""

CSV_CELLS = r"""cells AS (
  SELECT dataset, file_name, line_no,
         string_split(regexp_replace(line, '\r$', ''), ',') AS cells
  FROM csv_lines
),
firsts AS (
  SELECT dataset, arg_min(len(cells), (file_name, line_no)) AS dimension FROM cells GROUP BY ALL
),
checked AS (
  SELECT c.*, f.dimension,
         len(c.cells) = f.dimension AND list_bool_and(list_transform(c.cells, lambda x:
             regexp_full_match(x, '[ \t]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
             AND isfinite(TRY_CAST(trim(x, ' ' || chr(9)) AS DOUBLE)))) AS ok
  FROM cells c JOIN firsts f USING (dataset)
),
report AS (
  SELECT dataset, count(DISTINCT file_name) AS files, count(*) AS lines,
         CAST(any_value(dimension) AS INTEGER) AS dimension,
         count(*) FILTER (WHERE NOT ok) AS invalid_lines,
         arg_min(file_name, (file_name, line_no)) FILTER (WHERE NOT ok) AS first_bad_file,
         arg_min(line_no, (file_name, line_no)) FILTER (WHERE NOT ok) AS first_bad_line_no,
         CASE WHEN count(*) FILTER (WHERE NOT ok) = 0 THEN 'valid' ELSE 'rejected' END AS status
  FROM checked GROUP BY ALL
),
csv_points AS (
  SELECT c.dataset,
         row_number() OVER (PARTITION BY c.dataset ORDER BY c.file_name, c.line_no) - 1 AS id,
         list_transform(c.cells, lambda x: CAST(trim(x, ' ' || chr(9)) AS DOUBLE)) AS features
  FROM checked c JOIN report r USING (dataset) WHERE r.status = 'valid'
)"""
