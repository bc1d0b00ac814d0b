SELECT * FROM observations WHERE variable = 'DP04_0089'
