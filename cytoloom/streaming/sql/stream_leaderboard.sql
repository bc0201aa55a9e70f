SELECT researcher, n_measurements FROM $researcher_leaderboard
