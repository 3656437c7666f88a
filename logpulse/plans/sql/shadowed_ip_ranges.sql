-- uses: stretches
SELECT line_no, location, sum(size)::BIGINT AS addresses, (sum(size) FILTER (winner <> line_no))::BIGINT AS shadowed,
       coalesce(sum(size) FILTER (winning_location <> location), 0)::BIGINT AS conflicting, min(winner) AS first_winner
FROM stretches GROUP BY line_no, location HAVING shadowed > 0
