-- Every credited line once for each team that holds its owner.
-- uses: credited_lines, hierarchy_closure
SELECT h.root_emp_id AS emp_id, h.depth, c.* FROM credited_lines c JOIN hierarchy_closure h ON h.emp_id = c.be_emp_id
