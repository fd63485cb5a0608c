select * exclude (fetched_at), fetched_at from current_wines
