"""DuckDB SQL fragments shared by several query definitions."""


def words_sql(text_expr: str) -> str:
    """Return SQL that tokenizes a string expression into a list of words."""
    return rf"regexp_extract_all({text_expr}, '[^ \t\n\r\f]+')"


TOKENS_SQL = (
    f"(SELECT * EXCLUDE (line), unnest({words_sql('line')}) AS word FROM text_lines)"
)

TOKEN_POSITIONS_SQL = f"""(
    SELECT row_no, line_id, generate_subscripts(ws, 1) AS place,
        unnest(ws) AS w0, unnest(ws[2:]) AS w1, unnest(ws[3:]) AS w2, unnest(ws[4:]) AS w3
    FROM (SELECT row_number() OVER () AS row_no, line_id, {words_sql("line")} AS ws FROM text_lines)
)"""

FEED_COUNTS_SQL = f"(SELECT feed, word, count(*) AS cnt FROM {TOKENS_SQL} GROUP BY ALL)"

DATED_COUNTS_SQL = f"""(
    SELECT written_at::DATE AS written_on, word, count(*) AS cnt
    FROM {TOKENS_SQL} WHERE written_at IS NOT NULL GROUP BY ALL
)"""

ARTICLE_COUNTS_SQL = f"""(
    SELECT article_id, word, count(*) AS cnt FROM {TOKENS_SQL} WHERE article_id IS NOT NULL GROUP BY ALL
)"""
