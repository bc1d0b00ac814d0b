SELECT * EXCLUDE (moe) FROM observations
