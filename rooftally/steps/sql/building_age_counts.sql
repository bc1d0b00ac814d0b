SELECT * EXCLUDE (concept) FROM (${labelled_observations})
WHERE contains(label, 'units!!Built') AND NOT contains(label, 'Percent')
