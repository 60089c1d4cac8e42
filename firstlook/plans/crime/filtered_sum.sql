SELECT coalesce(sum(hom_doloso), 0)::BIGINT AS total FROM crime_months WHERE vano = 2015
