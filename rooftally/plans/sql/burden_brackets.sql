-- The income brackets of the cost burden table, lowest first.
[
    'Less than $20,000', '$20,000 to $34,999', '$35,000 to $49,999', '$50,000 to $74,999',
    '$75,000 or more'
]
