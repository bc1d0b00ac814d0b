SELECT * FROM observations WHERE variable = 'DP04_0046P' OR variable = 'DP04_0047P'
