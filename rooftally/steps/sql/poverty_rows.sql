SELECT * EXCLUDE (concept) FROM (${labelled_observations})
WHERE contains(label, 'poverty level') AND contains(label, 'Disability')
