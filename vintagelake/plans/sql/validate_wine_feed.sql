select wineid, fetched_at, reason from quarantine
