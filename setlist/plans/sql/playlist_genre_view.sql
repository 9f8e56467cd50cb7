-- with: _genre_models
select playlist_name, genre_category, genre_category_count, genre_category_pct, genre_category_sub_genres from summary
