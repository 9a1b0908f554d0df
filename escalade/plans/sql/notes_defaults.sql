SELECT _id, SR_Num, coalesce(Functional_Area, '') AS Functional_Area, coalesce(Root_Cause, '') AS Root_Cause, coalesce(Owner, '') AS Owner, coalesce(Dev_Team_Info, 'NA') AS Dev_Team_Info, coalesce(Support_Team_Info, 'NA') AS Support_Team_Info FROM request_notes
