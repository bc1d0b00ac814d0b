-- Household income brackets, lowest first.
[
    'Less than $5,000', '$5,000 to $9,999', '$10,000 to $14,999', '$15,000 to $19,999',
    '$20,000 to $24,999', '$25,000 to $34,999', '$35,000 to $49,999', '$50,000 to $74,999',
    '$75,000 to $99,999', '$100,000 to $149,999', '$150,000 or more'
]
