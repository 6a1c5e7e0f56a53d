"""Read-only analyses of members, raw files, the run log and the storage bucket."""
