"""Independent DuckDB SQL reference queries for the prompt plans."""

from lexmill.plans.inputs_sql import (
    BOOK_COUNTS,
    CURRENT_MODEL,
    PROMPTS,
    model_ctes,
    words_sql,
)

_SERVING_CTES = f"{CURRENT_MODEL}, {PROMPTS}, matches AS (FROM prompts JOIN offered USING (context))"

_JSON_BASE_QUERY = f"""WITH {_SERVING_CTES}
    SELECT prompt_id, count(word)::INT AS n_suggestions, coalesce(to_json(
        list({{label: word, probability: probability}} ORDER BY pos) FILTER (word IS NOT NULL)
    )::VARCHAR, '[]') AS json
    FROM prompts LEFT JOIN offered USING (context)"""

PROMPT_CONTEXTS = (
    f"WITH {PROMPTS} SELECT prompt_id, context FROM prompts WHERE is_accepted"
)

MATCHING_CELLS = (
    f"WITH {_SERVING_CTES} SELECT prompt_id, context, word, probability FROM matches"
)

RANKED_MATCHES = f"WITH {_SERVING_CTES} SELECT prompt_id, context, word, probability, pos FROM matches"

AUTOCOMPLETE = (
    f"WITH {_SERVING_CTES} SELECT prompt_id, word, probability, pos FROM matches"
)

BOX_AUTOCOMPLETE = f"{AUTOCOMPLETE} WHERE is_accepted"

ANSWERS_AS_JSON = f"{_JSON_BASE_QUERY} WHERE prompt IS NOT NULL GROUP BY prompt_id"

BOX_ANSWERS_AS_JSON = f"{_JSON_BASE_QUERY} WHERE is_accepted GROUP BY prompt_id"

SUGGESTIONS_FROM_BOOKS = f"""WITH {BOOK_COUNTS}, {model_ctes("book_counts")}, {PROMPTS}
    SELECT prompt_id, word, probability, pos FROM prompts JOIN model USING (context)
    WHERE is_accepted"""

BACKOFF_AUTOCOMPLETE = f"""WITH {_SERVING_CTES}
    SELECT prompt_id, offered.context, word, probability, pos
    FROM prompts CROSS JOIN range(1, 5) lengths(k)
    JOIN offered ON offered.context = array_to_string({words_sql("prompt")}[-k:], ' ')
    WHERE k <= len({words_sql("prompt")}) AND pos <= 5
    QUALIFY k = max(k) OVER (PARTITION BY prompt_id)"""

WORD_COMPLETIONS = f"""WITH {BOOK_COUNTS}, {PROMPTS},
    typing AS (
        SELECT prompt_id, {words_sql("prompt")}[-2] AS previous, {words_sql("prompt")}[-1] AS stem
        FROM prompts WHERE regexp_matches(prompt, '[a-zA-Z]$')
    ),
    candidates AS (
        SELECT phrase AS word, cnt AS word_cnt, phrase[:unnest(range(1, length(phrase)))] AS stem
        FROM book_counts WHERE n = 1 AND cnt > 2
    )
    SELECT prompt_id, word, coalesce(cnt, 0) AS pair_cnt, word_cnt, row_number() OVER (
        PARTITION BY prompt_id ORDER BY pair_cnt DESC, word_cnt DESC, word
    )::INT AS pos
    FROM typing JOIN candidates USING (stem)
    LEFT JOIN book_counts ON phrase = previous || ' ' || word
    QUALIFY pos <= 5"""

_COMPLETION_STEPS = ",".join(f"""
    step_{step} AS MATERIALIZED (
        SELECT prompt_id, list_append(words, word) AS words, {step} AS n_words,
            so_far * probability AS so_far
        FROM step_{step - 1} CROSS JOIN range(1, 5) lengths(k)
        JOIN offered ON pos = 1 AND context = array_to_string(words[-k:], ' ')
        WHERE k <= len(words) QUALIFY k = max(k) OVER (PARTITION BY prompt_id)
    )""" for step in range(1, 6))

PHRASE_COMPLETIONS = f"""WITH {_SERVING_CTES},
    step_0 AS (SELECT prompt_id, {words_sql("prompt")} AS words, 1::DOUBLE AS so_far FROM prompts),
    {_COMPLETION_STEPS}
    SELECT prompt_id, array_to_string(words[-n_words:], ' ') AS completion, n_words,
        so_far AS probability
    FROM ({" UNION ALL ".join(f"FROM step_{step}" for step in range(1, 6))})
    QUALIFY n_words = max(n_words) OVER (PARTITION BY prompt_id)"""

DAILY_HIT_RATE = f"""WITH {PROMPTS}
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, count(*) AS n_prompts,
        count(*) FILTER (NOT is_accepted) AS n_rejected,
        count(*) FILTER (is_accepted AND is_known) AS n_hits,
        n_prompts - n_rejected - n_hits AS n_misses,
        n_hits / nullif(n_hits + n_misses, 0) AS hit_rate
    FROM (SELECT *, context IN (SELECT context FROM model_cells) AS is_known FROM prompts)
    GROUP BY request_date"""

MISSED_CONTEXTS = f"""WITH {PROMPTS}
    SELECT context, count(*) AS n_prompts, count(DISTINCT visitor_id) AS n_visitors,
        row_number() OVER (ORDER BY count(*) DESC, context)::INT AS pos
    FROM prompts
    WHERE is_accepted AND context <> '' AND context NOT IN (SELECT context FROM model_cells)
    GROUP BY context QUALIFY pos <= 100"""

SUGGESTION_UPTAKE = f"""WITH {_SERVING_CTES},
    steps AS (
        SELECT context, lead(context) OVER visit AS next_context,
            epoch_us(lead(requested_at) OVER visit) - epoch_us(requested_at) AS gap
        FROM prompts WHERE visitor_id IS NOT NULL AND prompt IS NOT NULL
        WINDOW visit AS (PARTITION BY visitor_id ORDER BY requested_at, prompt_id)
    )
    SELECT pos, count(*) AS n_shown, count(*) FILTER (
        gap <= 60000000 AND starts_with(next_context || ' ', context || ' ' || word || ' ')
    ) AS n_taken, n_taken / n_shown AS uptake
    FROM steps JOIN offered USING (context) GROUP BY pos"""

BUILD_EXPOSURE = f"""WITH {_SERVING_CTES},
    served AS (
        SELECT build_no, build_no < max(build_no) OVER (PARTITION BY context) AS is_stale,
            (SELECT count(*) FROM prompts WHERE prompts.context = latest.context) AS n_prompts
        FROM latest
    )
    SELECT build_no, count(*) AS n_cells, count(*) FILTER (is_stale) AS n_stale,
        sum(n_prompts)::BIGINT AS n_shown, sum(if(is_stale, n_prompts, 0))::BIGINT AS n_stale_shown
    FROM served GROUP BY build_no"""
