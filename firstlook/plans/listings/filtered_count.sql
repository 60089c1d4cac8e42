SELECT count(*) AS n_rows FROM listings WHERE neighbourhood = 'Quillmere'
