SELECT advertiser_id FROM advertisers WHERE advertiser_id <> ''
