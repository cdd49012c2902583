SELECT *, format('{:,}', mapped) AS mapped_text, format('{:,}', improved) AS improved_text,
    format('{:,}', worsened) AS worsened_text
FROM {{report_stats}}
