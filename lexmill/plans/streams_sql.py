"""Expected streaming results, expressed as DuckDB SQL batch queries over the full tables."""

from lexmill.plans.inputs_sql import (
    ARTICLES,
    BOOK_COUNTS,
    CURRENT_MODEL,
    GRAPH,
    PROMPTS,
)
from lexmill.plans.models_sql import MODEL_FROM_COUNT_FILES

LIVE_PHRASE_COUNTS = f"""WITH {BOOK_COUNTS}
    SELECT phrase, n, count(*) AS cnt, min(loaded_at) AS first_loaded_at
    FROM phrases GROUP BY ALL HAVING cnt > 2"""

LIVE_MODEL = MODEL_FROM_COUNT_FILES

LIVE_ANSWERS = f"""WITH {CURRENT_MODEL}, {PROMPTS},
    lists AS (SELECT context, list(word ORDER BY pos) AS words FROM offered GROUP BY context)
    SELECT prompt_id,
        CASE WHEN NOT is_accepted THEN 'rejected' WHEN words IS NULL THEN 'miss' ELSE 'hit' END
            AS status,
        if(status = 'hit', words, []) AS suggestions
    FROM prompts LEFT JOIN lists USING (context)"""

LIVE_TRENDS = f"""WITH {PROMPTS},
    counts AS (
        SELECT to_timestamp((floor(epoch_us(requested_at) / 1800e6) - back) * 1800) AS window_start,
            context, count(*) AS n_prompts
        FROM prompts, range(2) steps(back) WHERE context <> '' GROUP BY ALL
    )
    SELECT *,
        row_number() OVER (PARTITION BY window_start ORDER BY n_prompts DESC, context)::INT AS pos
    FROM counts QUALIFY pos <= 3"""

LIVE_SESSIONS = f"""WITH {PROMPTS},
    paused AS (
        SELECT *, row_number() OVER visit AS place,
            epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER visit AS pause
        FROM prompts WHERE visitor_id IS NOT NULL
        WINDOW visit AS (PARTITION BY visitor_id ORDER BY requested_at, prompt_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY visitor_id ORDER BY place)
            AS session_no
        FROM paused
    )
    SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
        count(*) AS n_prompts, last(prompt ORDER BY place) AS last_prompt
    FROM numbered GROUP BY visitor_id, session_no"""

LIVE_ATTRIBUTION = f"""WITH {PROMPTS}
    SELECT search_id, count(prompt_id) AS n_prompts,
        last(prompt_id ORDER BY requested_at, prompt_id) AS last_prompt_id
    FROM (SELECT DISTINCT search_id, visitor_id, searched_at FROM search_log) searches
    LEFT JOIN prompts ON prompts.visitor_id = searches.visitor_id
        AND epoch_us(searched_at) - epoch_us(requested_at) BETWEEN 0 AND 60000000
    GROUP BY search_id"""

LIVE_INDEX = f"""WITH {ARTICLES}
    SELECT term, title, count(*) AS tf, record_id FROM places
    WHERE record_id IN (
        SELECT last(record_id ORDER BY fetched_at, record_id) FROM articles GROUP BY title
    )
    GROUP BY ALL"""

LIVE_DEGREES = f"""WITH {GRAPH}
    SELECT * FROM degrees JOIN (
        SELECT vertex, min(crawled_at) AS first_seen_at
        FROM (SELECT unnest([src, dst]) AS vertex, crawled_at FROM edges) GROUP BY vertex
    ) USING (vertex)"""
