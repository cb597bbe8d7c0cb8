-- Each KYC profile with its declared residency and its first CPF and PPS token.
SELECT *, residency[-1].country AS residency_cd,
  list_filter(identifiers, lambda item: item.type = 'CPF')[1].value_token AS cpf_token,
  list_filter(identifiers, lambda item: item.type = 'PPS')[1].value_token AS pps_token
FROM kyc_profiles
