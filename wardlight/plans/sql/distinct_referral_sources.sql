SELECT member AS referral_source FROM @dimension_members WHERE attribute = 'referral_source'
