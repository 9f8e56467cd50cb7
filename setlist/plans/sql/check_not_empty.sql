select 'dim_playlists' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from dim_playlists limit 1)
union all
select 'fact_playlist_popularity_and_size' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from fact_playlist_popularity_and_size limit 1)
union all
select 'dim_tracks' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from dim_tracks limit 1)
union all
select 'dim_track_artists' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from dim_track_artists limit 1)
union all
select 'fact_track_popularity' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from fact_track_popularity limit 1)
union all
select 'dim_artists' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from dim_artists limit 1)
union all
select 'dim_artist_genres' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from dim_artist_genres limit 1)
union all
select 'fact_artist_popularity' as table_name, cast(case when count(*) > 0 then 0 else 1 end as bigint) as failures, count(*) > 0 as passed from (select 1 from fact_artist_popularity limit 1)
