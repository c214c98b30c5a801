-- Each team's units and sales against its yearly targets, per canonical product.
-- uses: team_lines, fiscal_targets, hierarchy_closure
WITH sold AS (
    SELECT emp_id, period_year, canonical_product_code AS product_code,
           sum(quantity_sixths) / 6 AS quantity, sum(amount_sixths) / 6 AS amount
    FROM team_lines WHERE period_year IS NOT NULL AND period_month IS NOT NULL GROUP BY ALL
), planned AS (
    SELECT root_emp_id AS leader, fiscal_year, product_code,
           sum(unit_target_per_be) AS quantity, sum(val_target_per_be) * 100000 AS amount
    FROM fiscal_targets t JOIN hierarchy_closure h ON h.emp_id = t.emp_id GROUP BY ALL
)
SELECT coalesce(s.emp_id, p.leader) AS emp_id, coalesce(s.period_year, p.fiscal_year) AS period_year,
       coalesce(s.product_code, p.product_code) AS product_code,
       coalesce(s.quantity, 0) AS units, coalesce(p.quantity, 0)::DOUBLE AS unit_target,
       100 * units / nullif(unit_target, 0) AS unit_achievement_pct,
       coalesce(s.amount, 0) AS sales, coalesce(p.amount, 0)::DOUBLE AS target,
       100 * sales / nullif(target, 0) AS achievement_pct
FROM sold s FULL JOIN planned p
  ON p.leader = s.emp_id AND p.fiscal_year = s.period_year AND p.product_code IS NOT DISTINCT FROM s.product_code
