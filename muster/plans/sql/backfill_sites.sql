SELECT * EXCLUDE (feeds, was) FROM merged_sites WHERE feeds = 'both'
